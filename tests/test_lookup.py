import pytest
from pyspark.sql.functions import spark_partition_id

from aerolag.operators.lookup import BROADCAST_BYTES_KEY, fits_broadcast, lookup_join
from aerolag.runtime import create_local_dataframe
from tests.comparison import assert_same_rows

FACT_ROWS = [
    (row_id, ["hot", None, f"k{row_id % 500}"][row_id % 3]) for row_id in range(6_000)
]
TABLE = [("hot", 1), (None, 2), ("k2", 3), ("k2", 4), ("unused", 5)]


@pytest.fixture
def facts(spark):
    return create_local_dataframe(spark, FACT_ROWS, "row_id long, key string")


@pytest.fixture
def table(spark):
    return create_local_dataframe(spark, TABLE, "key string, value int")


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("left", True), ("inner", False)]
)
def test_broadcast_and_shuffle_joins_match_nested_loop_reference(
    facts, table, as_if_huge, small, how, match_nulls
):
    expected = []
    for row_id, key in FACT_ROWS:
        values = [
            value
            for lookup_key, value in TABLE
            if lookup_key == key and (key is not None or match_nulls)
        ]
        expected += [
            (row_id, key, value)
            for value in values or ([None] if how == "left" else [])
        ]
    joined = lookup_join(
        facts, table, ["key"], how=how, match_nulls=match_nulls, small=small
    )
    assert joined.columns == ["row_id", "key", "value"]
    assert_same_rows(joined.collect(), expected)


def test_large_table_uses_sort_merge_join_and_salts_hot_keys(
    facts, table, as_if_huge, configure, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined = lookup_join(facts, table, ["key"])
    key_partitions = joined.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) >= 4
    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_fits_broadcast_measures_bytes_not_rows(spark, configure):
    configure(BROADCAST_BYTES_KEY, 10_000)
    assert fits_broadcast(
        spark.range(10).selectExpr("'short' AS text", "array(1, 2) AS list")
    )
    assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) AS text"))
    assert not fits_broadcast(spark.range(10).selectExpr("sequence(1, 200) AS list"))
    assert not fits_broadcast(
        spark.range(10).selectExpr("array(repeat('x', 2000)) AS texts")
    )


def test_precomputed_counts_salt_hot_keys_without_scanning_facts(
    spark, facts, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_counts = create_local_dataframe(
        spark, [("hot", 2_000), ("k2", 4)], "key string, n long"
    )
    failing_facts = facts.filter("assert_true(row_id + rand() < 0) IS NULL")
    assert lookup_join(failing_facts, key_counts, ["key"], fact_counts="n").columns == [
        "row_id",
        "key",
        "n",
    ]

    joined = (
        lookup_join(facts, key_counts, ["key"], fact_counts="n")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in joined if row.key == "hot"}) >= 4
    assert sorted(row[:3] for row in joined) == [
        (*fact, {"hot": 2_000, "k2": 4}.get(fact[1])) for fact in FACT_ROWS
    ]
    assert lookup_join(
        facts, key_counts.limit(0), ["key"], small=False, fact_counts="n"
    ).count() == len(FACT_ROWS)
