import math

import numpy as np
import pytest
from hypothesis import settings
from aerolag.operators.metrics import compute_error_metrics
from aerolag.plans import evaluation
from aerolag.plans.evaluation_sql import HOLDOUT_PREDICTIONS, LABELED_PREDICTIONS
from aerolag.runtime import create_local_dataframe
from tests.comparison import assert_same_rows, read_csv_folder, run_sql


def errors_of(spark, pairs, *metrics):
    return compute_error_metrics(
        create_local_dataframe(spark, pairs, "label double, prediction double"), metrics
    ).first()


def test_metrics_match_hand_computed_values(spark):
    pairs = [
        (0, -2),
        (10, 12.25),
        (20, 20),
        (60, 50),
        (None, 1),
        (5, math.nan),
        (5, math.inf),
    ]
    errors = errors_of(
        spark, pairs, "n_used", "n_skipped", "mse", "rmse", "mae", "r2", "rmsle"
    )
    assert errors == pytest.approx(
        (4, 3, 27.265625, 5.221650, 3.5625, 0.947440, 0.129124), abs=1e-6
    )


def test_metric_edge_cases(spark):
    assert errors_of(spark, [(0.1, 0.1)] * 3, "r2").r2 == 1
    assert errors_of(spark, [(0.1, 0.2)] * 3, "r2").r2 == 0
    assert errors_of(spark, [(-2, 1), (3, 1)], "rmsle").rmsle is None
    assert errors_of(spark, [(None, 1)], "mse", "r2", "rmsle") == (None, None, None)


def test_blend_weights_minimize_mse_on_stored_predictions(spark, small_dir):
    oof_predictions = run_sql(
        f"FROM ({LABELED_PREDICTIONS}) WHERE usable AND split_name = 'oof'", small_dir
    ).to_pandas()
    errors = oof_predictions.pivot(
        index="row_id", columns="model_name", values="error"
    )[list(evaluation.BLENDED_MODELS)].dropna()
    result = evaluation.blend_weights(spark, small_dir).toArrow().to_pandas()
    random_weights = np.random.default_rng(0).dirichlet([1, 1, 1], 5_000)
    assert result.n_flights.tolist() == [len(errors)] * 3
    assert result.model_mse.tolist() == pytest.approx((errors**2).mean().tolist())
    assert result.blend_mse[0] == pytest.approx(
        np.mean((errors.values @ result.weight.values) ** 2)
    )
    assert (
        result.blend_mse[0]
        <= ((errors.values @ random_weights.T) ** 2).mean(axis=0).min()
    )


def test_predictions_are_exported_only_for_passing_models(
    spark, hostile_dir, tmp_path, caplog
):
    results = evaluation.evaluate_stored_predictions(
        spark, hostile_dir, str(tmp_path)
    ).collect()
    passed = {row.model_name: row.n_holdout for row in results if row.passed}
    assert (
        read_csv_folder(tmp_path / "answers").model_name.value_counts().to_dict()
        == passed
    )
    assert "perfect" in passed and "No answers for model 'Odd model'" in caplog.text
    assert_same_rows(spark.read.parquet(f"{tmp_path}/metrics").collect(), results)


def test_prediction_report_overwrites_previous_output(
    spark, hostile_dir, small_dir, tmp_path
):
    evaluation.prediction_report(spark, hostile_dir, str(tmp_path))
    evaluation.prediction_report(spark, small_dir, str(tmp_path))
    columns = ["model_name", "row_id", "predicted_arr_delay"]
    actual = read_csv_folder(tmp_path / "answers")
    expected = run_sql(HOLDOUT_PREDICTIONS, small_dir).to_pandas()
    assert_same_rows(actual[columns].values.tolist(), expected[columns].values.tolist())


def test_evaluation_shuffles_flights_in_only_one_step(spark, small_dir, monkeypatch):
    plans, materialize = [], evaluation.materialize

    def materialize_spy(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    for step in ("materialize", "store", "write_csv"):
        monkeypatch.setattr(evaluation, step, lambda df, _: materialize_spy(df, "step"))
    evaluation.evaluate_stored_predictions(spark, small_dir)
    assert [
        "hashpartitioning" in plan for plan in plans if "flights.parquet" in plan
    ] == [True, False]
