"""Tests for caching and materialization when training on large tables, simulated with a small synthetic one."""

import re
import time

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col

from aerolag.models import cross_validation
from aerolag.models.cross_validation import cross_validate, predict_out_of_fold
from aerolag.models.encoding import EffectLookup
from aerolag.models.learners import LinearLearner
from aerolag.models.regressors import LinearRegressor
from aerolag.models.training_set import training_set
from aerolag.models.tree_memory import TREE_BYTES_PER_CORE_KEY
from aerolag.operators.skew import TASK_ROWS
from tests.test_models import (
    N_FOLDS,
    SMALL_FOREST,
    TRAIN,
    to_spark_df,
    collect_sorted_array,
)

MAX_WIDE_ROWS_PATCH_TARGET = "aerolag.models.training_set.MAX_WIDE_ROWS"


def count_array_columns(df) -> int:
    return sum(dtype == "array<double>" for _, dtype in df.dtypes)


def test_large_training_set_omits_effect_arrays_without_changing_tree_predictions(
    spark, monkeypatch
):
    def get_array_count_and_predictions() -> tuple[int, np.ndarray]:
        with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
            predicted = predict_out_of_fold(
                data, {"prediction": cross_validate(data, SMALL_FOREST)}
            )
            return count_array_columns(data.for_trees().narrow), collect_sorted_array(
                predicted, "prediction"
            )

    n_wide, expected = get_array_count_and_predictions()
    monkeypatch.setattr(MAX_WIDE_ROWS_PATCH_TARGET, 100)
    n_narrow, actual = get_array_count_and_predictions()
    assert (n_wide, n_narrow) == (3, 0)
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(("room", "at_once"), [(1, 1), (10**9, N_FOLDS)])
def test_tree_fit_concurrency_is_limited_by_memory_budget(
    spark, configure, monkeypatch, room, at_once
):
    running, concurrency_samples = set(), []

    def slow_fit(data, regressor, fit: int) -> LinearLearner:
        running.add(fit)
        time.sleep(1)
        concurrency_samples.append(len(running))
        running.remove(fit)
        return LinearLearner((), (0.0,))

    configure(TREE_BYTES_PER_CORE_KEY, room)
    monkeypatch.setattr(cross_validation, "_fit_trees", slow_fit)
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        cross_validate(data, SMALL_FOREST)
    assert (len(concurrency_samples), max(concurrency_samples)) == (N_FOLDS, at_once)


def test_large_table_is_encoded_without_caching(spark, monkeypatch, capsys):
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        expected = collect_sorted_array(data.left_out(), *data.names.all)
    monkeypatch.setattr(MAX_WIDE_ROWS_PATCH_TARGET, 100)
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        data.rows.explain()
        assert "InMemory" not in capsys.readouterr().out.replace(
            "InMemoryFileIndex", ""
        )
        np.testing.assert_allclose(
            collect_sorted_array(data.left_out(), *data.names.all), expected, atol=1e-9
        )


@pytest.mark.parametrize("level", ["row_id % 500", "greatest(row_id - 1500, 0)"])
def test_large_effect_join_is_lazy_and_scales_partitions_with_row_count(
    spark, as_if_huge, configure, level
):
    configure(TASK_ROWS, 100)
    df = spark.range(2_000).toDF("row_id")
    levels = [(0, "row_id"), (1, level)]
    effects = spark.range(800).selectExpr(
        "int(id % 2) AS feature", "id div 2 AS level", "double(id) AS effect"
    )
    joined = EffectLookup.of(levels, effects, sizes=[1, 1]).join(df)
    expected = df.selectExpr(
        "row_id", *(f"if({key} < 400, 2D * ({key}) + {n}, NULL)" for n, key in levels)
    )
    assert sorted(joined.collect()) == expected.collect()
    assert joined.rdd.getNumPartitions() >= 20

    failing_effects = effects.filter(assert_true(col("level") < 0).isNull())
    assert (
        EffectLookup.of(levels, failing_effects, sizes=[1, 1]).join(df).columns
        == joined.columns
    )


def test_out_of_fold_predictions_are_unchanged_by_task_row_limit(
    spark, request, configure
):
    def get_file_count_and_predictions() -> tuple[int, np.ndarray]:
        with training_set(to_spark_df(spark, TRAIN).drop("tags"), N_FOLDS) as data:
            predicted = predict_out_of_fold(
                data, {"prediction": cross_validate(data, LinearRegressor())}
            )
            return len(data.narrow.inputFiles()), collect_sorted_array(
                predicted, "prediction"
            )

    _, expected = get_file_count_and_predictions()
    request.getfixturevalue("as_if_huge")
    configure(TASK_ROWS, len(TRAIN) // 40)
    n_files, actual = get_file_count_and_predictions()
    assert n_files > int(spark.conf.get("spark.sql.shuffle.partitions"))
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_small_effect_tables_use_single_key_broadcast_joins(spark, capsys):
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        data.rows.explain()
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out)
    assert len(join_keys) == 3 and not any("," in key for key in join_keys)
