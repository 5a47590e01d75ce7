import hashlib
import math
from collections import Counter

import pytest

from aerolag.operators import splitting
from aerolag.operators.splitting import (
    exact_sample,
    random_split,
    random_split_by_group,
    ordered_split,
    assign_folds,
)
from aerolag.sources.schemas import FLIGHTS


def ids(spark, n: int, num_partitions: int = 3):
    return spark.range(0, n, numPartitions=num_partitions).toDF("row_id")


def collect_sampled_ids(df, fraction: float, seed: int) -> set[int]:
    return {
        row.row_id
        for row in df.filter(exact_sample(df, fraction, seed).drawn).collect()
    }


def compute_expected_sample_ids(n: int, k: int) -> set[int]:
    return set(
        sorted(
            range(n), key=lambda i: hashlib.md5(f"sample:42:{i}".encode()).hexdigest()
        )[:k]
    )


@pytest.mark.parametrize(
    ("n", "fraction", "k"),
    [(11, 0.4, 4), (1, 0.4, 0), (0, 0.4, 0), (7, 1, 7), (7, 0, 0)],
)
def test_sample_size_is_exact(spark, n, fraction, k):
    assert collect_sampled_ids(
        ids(spark, n), fraction, 42
    ) == compute_expected_sample_ids(n, k)


def test_large_buckets_are_refined_in_additional_passes(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_MAX_COLLECTED_KEYS", 1)
    assert collect_sampled_ids(
        ids(spark, 30_000), 0.4, 42
    ) == compute_expected_sample_ids(30_000, 12_000)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sampled_ids = collect_sampled_ids(ids(spark, 500, 1), 0.4, 1)
    assert sampled_ids == collect_sampled_ids(ids(spark, 500, 7), 0.4, 1)
    assert sampled_ids != collect_sampled_ids(ids(spark, 500, 1), 0.4, 2)


@pytest.mark.parametrize(
    ("n", "share", "n_holdout"),
    [(11, 0.3, 4), (100, 0.07, 7), (1, 0.3, 1), (1234, 0.3, 371)],
)
def test_split_and_fold_sizes_are_exact(spark, n, share, n_holdout):
    split = random_split(ids(spark, n), share, 10, 42)
    fold_counts = Counter(row.fold for row in split.train.collect())
    fold_sizes = [fold_counts[fold] for fold in range(10)]
    assert (split.n_holdout, split.holdout.count()) == (n_holdout, n_holdout)
    assert sum(fold_sizes) == split.n_train == n - n_holdout
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_duplicate_ids_are_ordered_by_tiebreaker_column(spark):
    duplicates_df = spark.range(300).selectExpr("5L AS row_id", "id + 1 AS leg")
    assert sorted(
        row.leg
        for row in random_split(duplicates_df, 0.3, 2, 42, "leg").holdout.collect()
    ) == list(range(1, 91))


def test_sample_and_split_are_independent(spark):
    df = ids(spark, 5_000)
    holdout_ids = {
        row.row_id for row in random_split(df, 0.3, 10, 42).holdout.collect()
    }
    assert abs(
        len(holdout_ids & collect_sampled_ids(df, 0.4, 42)) - 600
    ) < 3 * math.sqrt(2_000)


def test_each_group_is_split_independently(spark, as_if_huge):
    group_expr = (
        "CASE WHEN row_id > 999 THEN 0 WHEN row_id > 10 THEN row_id % 7 + 1 END AS g"
    )
    df = (
        ids(spark, 3_000)
        .selectExpr("*", group_expr)
        .union(spark.range(1).selectExpr("-1L", "99L"))
    )
    rows = random_split_by_group(df, "g", 0.3, 42).collect()
    group_sizes = Counter(row.g for row in rows)
    train_sizes = Counter(row.g for row in rows if row.split_name == "train")
    assert len(rows) == 3_001
    assert all(
        row.n_train == train_sizes[row.g] == group_sizes[row.g] * 7 // 10
        for row in rows
    )


def test_ordered_split_rounds_train_size_down(spark):
    split = ordered_split(ids(spark, 11), ["row_id"], 0.8)
    assert [row.row_id for row in split.holdout.collect()] == [8, 9, 10]


def test_rejects_invalid_fraction_and_fold_count(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_sample(ids(spark, 3), 1.5, 42)
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(ids(spark, 3), 1, 42)


def test_sample_scans_input_twice_regardless_of_refinement_passes(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(20_000, numPartitions=2).toDF("row_id")
    expected = df.filter(exact_sample(df, 0.4, seed=1).drawn).collect()
    monkeypatch.setattr("aerolag.operators.splitting._MAX_COLLECTED_KEYS", 1)
    sample = exact_sample(df.mapInArrow(count_rows, df.schema), 0.4, seed=1)
    assert rows_read.value == 2 * 20_000
    assert df.filter(sample.drawn).collect() == expected


@pytest.mark.parametrize("share", [0, 0.37, 0.8, 1])
def test_unnumbered_split_matches_numbered_split(spark, as_if_huge, share):
    df = ids(spark, 600).selectExpr(
        "row_id div 3 AS row_id", "nullif(row_id div 3 % 7, 0) AS day"
    )
    expected_df = ordered_split(df, ["day", "row_id"], share).rows.drop("position")
    actual_df = ordered_split(df, ["day", "row_id"], share, numbered=False).rows
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())


def test_unnumbered_split_keeps_most_rows_in_original_partitions(spark, as_if_huge):
    split_df = ordered_split(ids(spark, 3_000), ["row_id"], 0.8, numbered=False).rows
    partition_ids = split_df.selectExpr(
        "row_id div 1000", "spark_partition_id()"
    ).collect()
    assert (
        len(partition_ids) == 3_000
        and sum(before != after for before, after in partition_ids) < 300
    )
