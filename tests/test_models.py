"""Test the model library against brute-force NumPy references on a small synthetic table with a known signal."""

import datetime
import json
import math
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from aerolag.models import least_squares
from aerolag.models.cross_validation import (
    cross_validate,
    fit_all_folds,
    predict_out_of_fold,
)
from aerolag.models.encoding import SMOOTHING_ROWS
from aerolag.models.learners import (
    TREE_OUTPUT_COLUMN,
    VECTOR_COLUMN,
    TreeLearner,
    with_feature_vector,
)
from aerolag.models.least_squares import (
    collect_grams,
    compute_gram_matrices,
    solve_per_group,
    solve_ridge,
)
from aerolag.models.model import Model
from aerolag.models.regressors import (
    FEATURE_STEPS,
    BoostedTreesRegressor,
    ForestRegressor,
    LinearRegressor,
)
from aerolag.models.roles import ColumnRoles, infer_roles
from aerolag.models.training_set import training_set
from aerolag.operators.metrics import compute_error_metrics
from aerolag.runtime import create_local_dataframe

N_FOLDS = 3
SCHEMA = "row_id long, fold int, signal double, noise double, flat int, kind string, tags array<string>, label double"
SMALL_FOREST = ForestRegressor(trees=4, depth=3)
SMALL_BOOSTED = BoostedTreesRegressor(trees=3, depth=2)


def made_up(n: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    signal = rng.normal(0, 1, n)
    kind = rng.choice(np.array(["a", "a", "a", "b", "", None]), n)
    tags = [[tag for tag in ("loud", "mute") if rng.random() < 0.4] for _ in range(n)]
    label = (
        10
        + 3 * signal
        + 4 * (kind == "b")
        + 2 * np.array(["loud" in row for row in tags])
        + rng.normal(0, 1, n)
    )
    signal[::50] = np.nan
    columns = [
        range(n),
        np.arange(n) % N_FOLDS,
        signal,
        rng.normal(0, 1, n),
        [7] * n,
        kind,
        tags,
        label,
    ]
    return pd.DataFrame(
        dict(zip("row_id fold signal noise flat kind tags label".split(), columns))
    )


def to_spark_df(spark, pdf: pd.DataFrame) -> DataFrame:
    return create_local_dataframe(spark, pdf.itertuples(index=False), SCHEMA)


def collect_sorted_array(df: DataFrame, *columns: str) -> np.ndarray:
    return np.array(
        [row[1:] for row in sorted(df.select("row_id", *columns).collect())], float
    )


def compute_mse(model, df: DataFrame) -> float:
    return compute_error_metrics(model.predict(df), ["mse"]).first().mse


TRAIN = made_up(600, seed=1)
FRESH = made_up(300, seed=2)


@pytest.fixture(scope="module")
def data(spark):
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as encoded:
        yield encoded


@pytest.fixture(scope="module")
def fresh(spark):
    return to_spark_df(spark, FRESH).drop("fold")


def compute_expected_features(
    row, held_out_fold: int, row_fold: int | None
) -> list[float]:
    train_rows = TRAIN[TRAIN.fold != held_out_fold]
    encoding_rows = train_rows[train_rows.fold != row_fold]

    def target_encode(level_mask) -> float:
        labels = encoding_rows.label[level_mask]
        return (labels - train_rows.label.mean()).sum() / (len(labels) + SMOOTHING_ROWS)

    signal = train_rows.signal.mean() if math.isnan(row.signal) else row.signal
    tags_effect = sum(
        target_encode([tag in tags for tags in encoding_rows.tags]) for tag in row.tags
    )
    return [
        signal,
        row.noise,
        row.flat,
        target_encode([kind == row.kind for kind in encoding_rows.kind]),
        tags_effect,
    ]


def test_column_roles_are_inferred_from_types_and_values(spark):
    dates = [datetime.date(2023, 1, day) for day in (1, 2, 3)]
    rows = zip(
        dates,
        [1, 2, 3],
        map(str, dates),
        ["2020-05-05", "soon", "2021-01-01"],
        "xyz",
        "ccc",
        [["t"], None, []],
    )
    schema = "day date, n int, echo string, other_day string, id string, same string, tags array<string>"
    df = create_local_dataframe(spark, rows, schema)
    assert infer_roles(df, ignore=()) == ColumnRoles(
        ["n"], ["day", "other_day"], ["id"], {"tags": 1}
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_features_are_computed_from_training_folds_only(
    request, spark, fresh, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("as_if_huge")
    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        for fit in (1, N_FOLDS):
            expected = [
                compute_expected_features(row, fit, row.fold)
                for row in TRAIN[TRAIN.fold != fit].itertuples()
            ]
            np.testing.assert_allclose(
                collect_sorted_array(data.examples(fit), *data.names.all),
                expected,
                atol=1e-9,
            )
        expected = [
            compute_expected_features(row, row.fold, None) for row in TRAIN.itertuples()
        ]
        np.testing.assert_allclose(
            collect_sorted_array(data.left_out(), *data.names.all), expected, atol=1e-9
        )
    expected = [
        compute_expected_features(row, N_FOLDS, None) for row in FRESH.itertuples()
    ]
    np.testing.assert_allclose(
        collect_sorted_array(data.encoder.apply(fresh), *data.names.all),
        expected,
        atol=1e-9,
    )


def test_single_pass_linear_cross_validation_matches_per_fold_least_squares(data):
    trial = cross_validate(data, LinearRegressor(step="plain", penalty=0))
    predicted = collect_sorted_array(
        predict_out_of_fold(data, {"prediction": trial}), "prediction"
    )[:, 0]
    for fit in range(N_FOLDS):
        train = collect_sorted_array(
            data.examples(fit), lit(1), *data.names.all, "label"
        )
        validation = collect_sorted_array(
            data.left_out(fit), lit(1), *data.names.all, "label"
        )
        expected = validation[:, :-1] @ np.linalg.lstsq(train[:, :-1], train[:, -1])[0]
        np.testing.assert_allclose(predicted[TRAIN.fold == fit], expected, atol=1e-7)
        assert trial.folds[fit].mse == pytest.approx(
            np.mean((expected - validation[:, -1]) ** 2)
        )
    assert trial.refitted.coefficients == pytest.approx(
        fit_all_folds(data, trial.regressor).coefficients
    )


def test_gram_matrices_for_all_steps_use_single_pass_without_duplicating_rows(
    spark, monkeypatch
):
    row_counts = []
    map_in_arrow = type(spark.range(0)).mapInArrow

    def map_in_arrow_spy(df, *args):
        row_counts.append(df.count())
        return map_in_arrow(df, *args)

    with training_set(to_spark_df(spark, TRAIN), N_FOLDS) as data:
        with monkeypatch.context() as patch:
            patch.setattr(type(data.rows), "mapInArrow", map_in_arrow_spy)
            grams = {
                name: data.gram(step(data.names), 1, left_out=False)
                for name, step in FEATURE_STEPS.items()
            }
        assert row_counts == [len(TRAIN)]
        for name in ("crossed", "rooted"):
            expected = sum(
                collect_grams(
                    data.examples(1), "fold", FEATURE_STEPS[name](data.names)
                ).values()
            )
            np.testing.assert_allclose(grams[name], expected, atol=1e-8)


def test_boosted_trees_match_spark_ml_on_all_features(data):
    learner = fit_all_folds(
        data, BoostedTreesRegressor(trees=3, depth=2, min_leaf_rows=1, rate=0.6)
    )
    examples = data.examples(N_FOLDS)
    features = data.names.all
    gbt = GBTRegressor(
        featuresCol=VECTOR_COLUMN,
        predictionCol=TREE_OUTPUT_COLUMN,
        maxIter=3,
        maxDepth=2,
        stepSize=0.3,
    )
    reference = TreeLearner(features, gbt.fit(with_feature_vector(examples, features)))
    predictions = collect_sorted_array(
        reference.predict(learner.predict(examples, "a"), "b"), "a", "b"
    )
    np.testing.assert_allclose(predictions[:, 0], predictions[:, 1], atol=1e-9)


def test_trees_learn_feature_interactions_and_train_on_multiple_partitions(spark):
    flags = (
        f"int(rand({seed}) < 0.5) AS {name}"
        for seed, name in ((100, "a"), (200, "b"), (300, "c"))
    )
    df = spark.range(20_000).selectExpr("id AS row_id", "int(id % 2) AS fold", *flags)
    df = df.selectExpr("*", "30 * (a ^ b) + randn(400) AS label")
    with training_set(df, 2) as data:
        assert data.for_trees().rows.rdd.getNumPartitions() >= min(
            4, spark.sparkContext.defaultParallelism
        )
        for regressor in (ForestRegressor(), BoostedTreesRegressor()):
            scored = Model(data.encoder, fit_all_folds(data, regressor)).predict(df)
            assert compute_error_metrics(scored, ["r2"]).first().r2 > 0.9


def test_trees_use_all_informative_features(spark):
    names = [f"x{index}" for index in range(24)]
    feature_exprs = (
        f"rand({100 * index}) AS {name}" for index, name in enumerate(names)
    )
    df = spark.range(4_000).selectExpr(
        "id AS row_id", "int(id % 2) AS fold", *feature_exprs
    )
    with training_set(df.selectExpr("*", f"{' + '.join(names)} AS label"), 2) as data:
        for regressor in (ForestRegressor(), BoostedTreesRegressor(depth=5)):
            assert fit_all_folds(
                data, regressor
            ).trees.featureImportances.numNonzeros() == len(names)


def test_prediction_ignores_tag_order_and_unseen_tags(spark, data):
    unseen_tags = [f"new {index}" for index in range(500)]
    tag_lists = [
        ["loud", "mute"],
        ["mute", *unseen_tags, "loud"],
        [*unseen_tags, None, "loud", "mute"],
        ["x", "y", "mute", "loud"],
    ]
    rows = [
        (row_id, 0, 1.0, 1.0, 7, "a", tags, None)
        for row_id, tags in enumerate([*tag_lists, unseen_tags, None])
    ]
    model = Model(data.encoder, fit_all_folds(data, LinearRegressor()))
    *tagged, unknown, untagged = collect_sorted_array(
        model.predict(create_local_dataframe(spark, rows, SCHEMA)), "prediction"
    )[:, 0]
    assert tagged == pytest.approx(
        [tagged[0]] * 4
    ) and unknown == untagged != pytest.approx(tagged[0], abs=0.5)


def test_values_too_large_for_statistics_are_logged(spark, caplog):
    with training_set(
        to_spark_df(
            spark, TRAIN.assign(noise=TRAIN.noise.where(TRAIN.row_id > 1, 1e200))
        ),
        N_FOLDS,
    ):
        assert "2 values of noise are beyond" in caplog.text


def test_model_trained_on_empty_data_does_not_overwrite_saved_model(
    spark, data, tmp_path, caplog
):
    Model(data.encoder, fit_all_folds(data, LinearRegressor())).save(str(tmp_path))
    with training_set(to_spark_df(spark, TRAIN[:0]), N_FOLDS) as empty_data:
        Model(empty_data.encoder, fit_all_folds(empty_data, LinearRegressor())).save(
            str(tmp_path)
        )
    assert (
        Model.load(spark, str(tmp_path)).encoder.n_rows == len(TRAIN)
        and "no model is saved" in caplog.text
    )


def test_out_of_fold_predictions_match_per_fold_tree_models(data):
    trial = cross_validate(data, SMALL_FOREST)
    predicted = collect_sorted_array(
        predict_out_of_fold(data, {"prediction": trial}), "prediction"
    )[:, 0]
    for fit, fold in enumerate(trial.folds):
        expected = collect_sorted_array(
            fold.learner.predict(data.left_out(fit), "prediction"), "prediction"
        )[:, 0]
        np.testing.assert_allclose(predicted[TRAIN.fold == fit], expected, atol=1e-9)
        assert fold.mse == pytest.approx(
            np.mean((expected - TRAIN.label[TRAIN.fold == fit]) ** 2)
        )


def test_gram_matrices_aggregate_across_partitions_batches_and_many_groups(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    monkeypatch.setattr(least_squares, "_MAX_OPEN_GROUPS", 3)
    df = spark.range(0, 1_000, numPartitions=4).selectExpr(
        "nullif(id % 10, 0) AS g", "double(id) AS x"
    )
    coefficients = solve_per_group(
        compute_gram_matrices(
            df.selectExpr("*", "5 + coalesce(g, -1) * x AS label"), "g", ["x"]
        ),
        0,
    )
    assert dict(coefficients.collect()) == {
        g or None: pytest.approx([5, g or -1]) for g in range(10)
    }


def test_constant_features_get_zero_weight_and_duplicates_share_weight(spark):
    df = spark.range(100).selectExpr("0 AS g", "id / 7 AS x", "1 + 4 * id / 7 AS label")
    assert solve_ridge(
        collect_grams(df, "g", ["x", "0.1D", "x"])[0], 0
    ).tolist() == pytest.approx([1, 2, 0, 2])


def test_predictions_are_finite_for_missing_unseen_and_extreme_values(spark, data):
    rows = [
        (1, 0, None, math.nan, None, "unseen", None, None),
        (2, 0, 1e308, -math.inf, 0, None, ["new", None], 1.0),
    ]
    for regressor in (LinearRegressor(step="crossed"), SMALL_FOREST):
        model = Model(data.encoder, fit_all_folds(data, regressor))
        assert (
            np.isfinite(
                collect_sorted_array(
                    model.predict(create_local_dataframe(spark, rows, SCHEMA)),
                    "prediction",
                )
            ).sum()
            == 2
        )


def test_out_of_fold_error_is_robust_to_single_outlier(spark, data):
    outlier_pdf = TRAIN.assign(noise=TRAIN.noise.where(TRAIN.row_id != 7, 1e9))
    with training_set(to_spark_df(spark, outlier_pdf), N_FOLDS) as outlier_data:
        assert (
            cross_validate(outlier_data, LinearRegressor()).mse
            < 1.1 * cross_validate(data, LinearRegressor()).mse
        )
