"""Streaming jobs that predict flight delays and track prediction error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from aerolag.models.model import Model
from aerolag.operators.lookup import fits_broadcast, disable_broadcast
from aerolag.operators.metrics import LABEL, compute_error_metrics
from aerolag.operators.splitting import HOLDOUT, SPLIT
from aerolag.plans.flights import TARGET, clipped_delay, load_flights, reported_delay
from aerolag.plans.ingestion import FLIGHT_FEED
from aerolag.plans.training import (
    labelled_flights,
    saved_and_reloaded,
    timetable,
    train_model,
)
from aerolag.runtime import run_concurrently, scratch_path
from aerolag.sources.csv_lines import get_accepted_records
from aerolag.sources.id_buckets import IdBuckets
from aerolag.sources.keyed_table import KeyedTable, partition_by_month
from aerolag.sources.tables import FLIGHT_LINES, MODEL_SCORES
from aerolag.streaming.ingestion import parse_flight_batch
from aerolag.streaming.runner import Pace

_MODEL_DAY_KEYS = ("model_name", "flightdate")
_ERRORS_SCHEMA = "model_name string, flightdate date, n_used bigint, n_skipped bigint, mse double, mae double, batch_id bigint"


def stream_score_flights(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append a predicted delay for each incoming flight to ``<output>/answers``.

    The first run trains a model on the stored flights and saves it to ``<output>/model``; later runs reuse it.
    """
    output = output or scratch_path(spark, "stream")
    if Model.is_saved(spark, f"{output}/model"):
        model = Model.load(spark, f"{output}/model")
    else:
        model = saved_and_reloaded(
            train_model(labelled_flights(spark, data_dir)), f"{output}/model"
        )

    def score_batch(lines: DataFrame) -> DataFrame:
        flights = get_accepted_records(parse_flight_batch(lines), FLIGHT_FEED.id_column)
        prediction_col = reported_delay().alias(f"predicted_{TARGET}")
        return model.predict(timetable(flights)).select(
            "row_id", "flightdate", "dep_airport", "tail_number", prediction_col
        )

    return pace.append(
        pace.follow(spark, FLIGHT_LINES, data_dir), score_batch, f"{output}/answers"
    )


def stream_error_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain holdout error metrics per model and flight date in ``<output>/daily_errors``.

    The first run writes each flight's date and label to ``<output>/labels``, the lookup table for the micro-batches.
    """
    output = output or scratch_path(spark, "stream")
    scores = pace.follow(spark, MODEL_SCORES, data_dir).filter(col(SPLIT) == HOLDOUT)
    flights = load_flights(spark, data_dir).select(
        "row_id", "flightdate", clipped_delay().alias(LABEL)
    )
    labels = IdBuckets.open(flights.dropna(subset="flightdate"), f"{output}/labels")
    table = KeyedTable(
        spark,
        f"{output}/daily_errors",
        _ERRORS_SCHEMA,
        _MODEL_DAY_KEYS,
        partition_by_month("flightdate"),
    )
    return pace.accumulate(
        scores,
        lambda batch_df: _summarize_errors(batch_df, labels),
        _combine_errors,
        table,
    )


def _summarize_errors(scores: DataFrame, labels: IdBuckets) -> DataFrame:
    """Compute a batch's error metrics, reading only the label buckets it needs.

    A small batch is broadcast to avoid shuffling the labels.
    """
    labels_df, is_small = run_concurrently(
        scores.sparkSession,
        lambda: labels.around(scores),
        lambda: fits_broadcast(scores),
    )
    joined_df = labels_df.join(
        broadcast(scores) if is_small else disable_broadcast(scores), "row_id"
    )
    return compute_error_metrics(
        joined_df, ["n_used", "n_skipped", "mse", "mae"], _MODEL_DAY_KEYS
    )


def _combine_errors(summaries: DataFrame) -> DataFrame:
    counts = (f"sum({name}) AS {name}" for name in ("n_used", "n_skipped"))
    weighted_means = (
        f"try_divide(sum({name} * n_used), sum(n_used)) AS {name}"
        for name in ("mse", "mae")
    )
    return summaries.groupBy(*_MODEL_DAY_KEYS).agg(
        *map(expr, (*counts, *weighted_means))
    )
