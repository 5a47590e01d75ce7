"""Validate, evaluate, blend and report stored model predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log1p,
    sqrt,
    when,
)

from aerolag.functions.numbers import (
    finite_or_null,
    floor_at_zero,
    inverse_log1p,
    is_missing,
    make_finite,
)
from aerolag.models.blending import ErrorProducts
from aerolag.operators.lookup import lookup_join, disable_broadcast
from aerolag.operators.metrics import LABEL, PREDICTION, compute_error_metrics
from aerolag.operators.splitting import HOLDOUT, OUT_OF_FOLD, SPLIT
from aerolag.plans.charts import aircraft_series, scatter_counts
from aerolag.plans.flights import TARGET, clipped_delay, load_flights, reported_delay
from aerolag.plans.history import with_flight_order
from aerolag.runtime import create_local_dataframe, materialize, scratch_path
from aerolag.sources.csv_files import write_csv
from aerolag.sources.output import store
from aerolag.sources.tables import MODEL_SCORES

log = logging.getLogger(__name__)

MODEL_SPLIT_KEYS = ("model_name", SPLIT)
SEGMENT_COLUMNS = ("tail_number", "airline", "dep_airport", "flightdate")
BLENDED_MODELS = ("linear", "forest", "boosted")
WEIGHT_GRID_STEPS = 20


def _join_flights(scores: DataFrame, flights: DataFrame) -> DataFrame:
    """Left join predictions to their flights and add the ``label`` column.

    Both sides grow with the data, so this uses a shuffle join. Each flight is scored at most once
    per model, so the join key is not skewed.
    """
    return scores.join(
        disable_broadcast(flights.withColumn(LABEL, clipped_delay())), "row_id", "left"
    )


def _load_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _join_flights(
        MODEL_SCORES.load(spark, data_dir), load_flights(spark, data_dir)
    )


def _filter_valid_holdout(predictions: DataFrame) -> DataFrame:
    is_valid = isnotnull(LABEL) & isnotnull(finite_or_null(col(PREDICTION)))
    return predictions.filter((col(SPLIT) == HOLDOUT) & is_valid)


def _select_holdout_predictions(
    predictions: DataFrame, *extra_columns: str
) -> DataFrame:
    delay_columns = (
        col(LABEL).alias(TARGET),
        reported_delay().alias(f"predicted_{TARGET}"),
    )
    return _filter_valid_holdout(predictions).select(
        "model_name", *extra_columns, *delay_columns
    )


def _build_prediction_report(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the valid holdout rows of materialized ``predictions`` with their ``flight_order``.

    ``flight_order`` is computed only for the (aircraft, date) pairs that appear in the report.
    """
    detail_columns = ["row_id", "flightdate", "dep_airport", "tail_number"]
    holdout = _select_holdout_predictions(predictions, *detail_columns)
    day_keys = ["tail_number", "flightdate"]
    aircraft_days = materialize(
        holdout.select(day_keys).dropna().distinct(), "answered-days"
    )
    legs = lookup_join(
        flights.select(*day_keys, "deptime_order", "row_id"),
        aircraft_days,
        day_keys,
        how="inner",
    )
    flight_orders = with_flight_order(materialize(legs, "answered-legs")).select(
        "row_id", "flight_order"
    )
    report = holdout.join(disable_broadcast(flight_orders), "row_id", "left")
    return report.select(
        "model_name", *detail_columns, "flight_order", TARGET, f"predicted_{TARGET}"
    )


def _materialize_labeled_predictions(
    scores: DataFrame, flights: DataFrame
) -> DataFrame:
    projected_flights = flights.select(
        "row_id", "flightdate", "dep_airport", "tail_number", TARGET
    )
    return materialize(_join_flights(scores, projected_flights).drop(TARGET), "pairs")


def _prediction_status() -> Column:
    prediction = col(PREDICTION)
    is_infinite = isnull(finite_or_null(prediction))
    return (
        when(is_missing(prediction), "missing")
        .when(is_infinite, "infinite")
        .otherwise("ok")
    )


def _safe_prediction() -> Column:
    return make_finite(floor_at_zero(col(PREDICTION)))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored predictions to their flights.

    ``prediction`` is the raw value, or null if it is not finite. ``safe_prediction`` is always
    finite and non-negative.
    """
    return _load_labeled_predictions(spark, data_dir).select(
        "row_id",
        *MODEL_SPLIT_KEYS,
        "flightdate",
        "tail_number",
        LABEL,
        _prediction_status().alias("status"),
        finite_or_null(col(PREDICTION)).alias(PREDICTION),
        _safe_prediction().alias("safe_prediction"),
    )


def missing_prediction_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and flag missing labels and predictions, which would invalidate metrics, per model and split."""
    counts = (
        attach_predictions(spark, data_dir)
        .groupBy(*MODEL_SPLIT_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull(LABEL)).alias("n_missing_label"),
            F.expr("count_if(status = 'missing') AS n_missing_prediction"),
            F.expr("count_if(status = 'infinite') AS n_infinite"),
        )
    )
    return counts.withColumn(
        "has_missing", F.expr("n_missing_label + n_missing_prediction > 0")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 of the raw predictions per model and split."""
    return compute_error_metrics(
        _load_labeled_predictions(spark, data_dir),
        ["n_used", "n_skipped", "mse", "rmse", "mae", "r2"],
        MODEL_SPLIT_KEYS,
    )


def log_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared log error per model and split.

    ``rmsle`` interprets predictions as minutes. ``rmsle_exp`` interprets them as ``ln(1 + minutes)``,
    for models trained on the log-transformed delay.
    """

    def rmsle(minutes: Column) -> Column:
        return sqrt(avg(F.pow(log1p(LABEL) - log1p(minutes), 2)))

    prediction = col("safe_prediction")
    labeled = attach_predictions(spark, data_dir).filter(isnotnull(LABEL))
    return labeled.groupBy(*MODEL_SPLIT_KEYS).agg(
        count("*").alias("n_rows"),
        rmsle(prediction).alias("rmsle"),
        rmsle(inverse_log1p(prediction)).alias("rmsle_exp"),
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout error by aircraft, airline, departure airport and day."""
    holdout = _filter_valid_holdout(
        _load_labeled_predictions(spark, data_dir)
    ).withColumn("flightdate", col("flightdate").cast("string"))
    segments = holdout.unpivot(
        ["model_name", LABEL, PREDICTION],
        list(SEGMENT_COLUMNS),
        "segment",
        "segment_value",
    )
    group_keys = ["model_name", "segment", "segment_value"]
    metrics = compute_error_metrics(
        segments, ["n_used", "mean_label", "mae", "rmse"], group_keys
    )
    return metrics.withColumnRenamed("n_used", "n_flights")


def prediction_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each holdout flight's actual and predicted delay to ``<output>/answers`` and return the report."""
    output = output or scratch_path(spark, "report")
    scores = MODEL_SCORES.load(spark, data_dir).filter(col(SPLIT) == HOLDOUT)
    flights = load_flights(spark, data_dir)
    report = materialize(
        _build_prediction_report(
            _materialize_labeled_predictions(scores, flights), flights
        ),
        "answers",
    )
    write_csv(report, f"{output}/answers")
    return report


def aircraft_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted delay over time for the aircraft in each model's first four holdout predictions."""
    holdout = materialize(
        _select_holdout_predictions(
            _load_labeled_predictions(spark, data_dir),
            "row_id",
            "flightdate",
            "tail_number",
        ),
        "answers",
    )
    return aircraft_series(holdout, by=["model_name"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout flights by model, actual delay and predicted delay."""
    return scatter_counts(
        _select_holdout_predictions(_load_labeled_predictions(spark, data_dir)),
        by=["model_name"],
    )


def evaluate_stored_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every model and publish predictions only for those whose holdout rows are all valid.

    Writes the returned table to ``<output>/metrics`` and the prediction report to ``<output>/answers``.
    """
    output = output or scratch_path(spark, "evaluation")
    scores = MODEL_SCORES.load(spark, data_dir)
    flights = load_flights(spark, data_dir)
    predictions = _materialize_labeled_predictions(scores, flights)
    metrics = store(_evaluate_models(predictions), f"{output}/metrics")
    for model in metrics.filter("NOT passed").toLocalIterator():
        log.warning(
            "No answers for model %r: %d of its %d holdout rows are bad",
            model.model_name,
            model.n_bad,
            model.n_holdout,
        )
    publishable = lookup_join(
        predictions,
        metrics.filter("passed").select("model_name"),
        ["model_name"],
        how="inner",
    )
    write_csv(_build_prediction_report(publishable, flights), f"{output}/answers")
    return metrics


def _evaluate_models(predictions: DataFrame) -> DataFrame:
    def metric_sql(split: str, expr: str) -> str:
        return f"max({expr}) FILTER (WHERE {SPLIT} = '{split}')"

    passed_expr = f"{metric_sql(HOLDOUT, 'n_skipped')} <=> 0"
    metric_exprs = {name: metric_sql(HOLDOUT, name) for name in ("mse", "mae", "r2")}
    metric_exprs |= {
        f"{split}_rmsle": metric_sql(split, "rmsle") for split in (HOLDOUT, OUT_OF_FOLD)
    }
    agg_exprs = [
        f"coalesce({metric_sql(HOLDOUT, 'n_used + n_skipped')}, 0) AS n_holdout",
        f"coalesce({metric_sql(HOLDOUT, 'n_skipped')}, 0) AS n_bad",
        f"{passed_expr} AS passed",
        *(
            f"if({passed_expr}, {expr}, NULL) AS {name}"
            for name, expr in metric_exprs.items()
        ),
    ]
    split_metrics = compute_error_metrics(
        predictions,
        ["n_used", "n_skipped", "mse", "mae", "r2", "rmsle"],
        MODEL_SPLIT_KEYS,
    )
    return split_metrics.groupBy("model_name").agg(*map(F.expr, agg_exprs))


def _pivot_predictions(
    scores: DataFrame, flights: DataFrame, split: str, models: Sequence[str]
) -> DataFrame:
    """Pivot ``split`` to one column per model, keeping only flights with a finite prediction from every model."""
    split_scores = scores.filter(
        (col(SPLIT) == split) & col("model_name").isin(*models)
    )
    cleaned_scores = split_scores.withColumn(
        PREDICTION, finite_or_null(col(PREDICTION))
    )
    model_columns = [
        F.max(when(col("model_name") == name, col(PREDICTION))).alias(name)
        for name in models
    ]
    labels = flights.select("row_id", clipped_delay().alias(LABEL))
    return (
        cleaned_scores.groupBy("row_id")
        .agg(*model_columns)
        .dropna()
        .join(disable_broadcast(labels), "row_id")
    )


def blend_weights(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BLENDED_MODELS
) -> DataFrame:
    """Find the model weights that minimize the out-of-fold MSE of the blended prediction."""
    scores = MODEL_SCORES.load(spark, data_dir)
    flights = load_flights(spark, data_dir)
    errors = ErrorProducts.measure(
        _pivot_predictions(scores, flights, OUT_OF_FOLD, models), models
    )
    weights = errors.best_weights()
    rows = [
        (name, errors.n_rows, model_mse, weight, errors.mse(weights))
        for name, model_mse, weight in zip(models, errors.model_mse, weights)
        if errors.n_rows
    ]
    schema = "model_name string, n_flights long, model_mse double, weight double, blend_mse double"
    return create_local_dataframe(spark, rows, schema)


def blend_stored_predictions(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BLENDED_MODELS
) -> DataFrame:
    """Blend the holdout predictions using weights from a grid search (step 0.05) on out-of-fold error."""
    scores = MODEL_SCORES.load(spark, data_dir)
    flights = load_flights(spark, data_dir)
    errors = ErrorProducts.measure(
        _pivot_predictions(scores, flights, OUT_OF_FOLD, models), models
    )
    weights = dict(zip(models, errors.best_grid_weights(WEIGHT_GRID_STEPS)))
    blended = sum(weight * col(name) for name, weight in weights.items())
    return _pivot_predictions(scores, flights, HOLDOUT, models).select(
        "row_id",
        LABEL,
        *(lit(weight).alias(f"w_{name}") for name, weight in weights.items()),
        F.round(blended, 6).alias("blended"),
    )
