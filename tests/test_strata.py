import random

from pyspark.sql.functions import lit, xxhash64

from aerolag.operators.splitting import stratified_split


def test_stratified_split_uses_systematic_sampling_without_shuffle(spark, capsys):
    n_rows, n_holdout = 15_000, 3_000
    df = spark.range(0, n_rows, numPartitions=3).selectExpr(
        "id", "nullif(id % 7, 0) AS kind"
    )
    sorted_rows = df.orderBy(xxhash64("kind"), xxhash64(lit(5), "id", "kind")).collect()
    offset = random.Random(5).randrange(n_rows)
    expected = {
        row
        for rank, row in enumerate(sorted_rows, start=1)
        if (rank * n_holdout + offset) % n_rows < n_holdout
    }

    split = stratified_split(df, "kind", 0.2, seed=5)

    assert (
        set(split.holdout.collect()) == expected
        and split.train.count() == n_rows - n_holdout
    )
    split.rows.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
