"""Row-level cleaning and missing-value imputation jobs for flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, weekday

from aerolag.functions.numbers import floor_at_zero
from aerolag.operators.columns import drop_incomplete, numeric_columns
from aerolag.operators.imputation import FillValues
from aerolag.operators.profiling import summarize
from aerolag.operators.splitting import SPLIT, TRAIN, ordered_split
from aerolag.plans.flights import (
    ORDERED_TRAIN_FRACTION,
    TARGET,
    TIME_ORDER,
    EXCLUDED_COLUMNS,
    clipped_delay,
    load_flights,
    normalize_flights,
)
from aerolag.plans.weather import ROUTE_WEATHER_MEASURES, join_weather_both_ends
from aerolag.runtime import create_local_dataframe, materialize, scratch_path
from aerolag.sources.tables import FLIGHTS


def clean(flights: DataFrame) -> DataFrame:
    """Normalize flights, clip the delays and drop any ``EXCLUDED_COLUMNS``. Other columns pass through."""
    clipped_columns = {
        TARGET: clipped_delay(),
        "delay_lastaircraft": floor_at_zero(col("delay_lastaircraft")),
    }
    return (
        normalize_flights(flights).drop(*EXCLUDED_COLUMNS).withColumns(clipped_columns)
    )


def calendar_columns() -> dict[str, Column]:
    """Return expressions for the day of week (Monday is 0) and month of ``flightdate``."""
    return {"day_of_week": weekday("flightdate"), "flight_month": month("flightdate")}


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flights, clip the target and drop the columns that must not be used as model features."""
    return clean(FLIGHTS.load(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flights that have no missing values."""
    return drop_incomplete(clean_flights(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date, day of week, month and time-of-day code."""
    features_df = load_flights(spark, data_dir).withColumns(calendar_columns())
    return features_df.select(
        "row_id", "flightdate", "day_of_week", "flight_month", "deptime_order"
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric flight columns, including the target, with missing values imputed by exact medians."""
    flights = FLIGHTS.load(spark, data_dir)
    numeric_cols = numeric_columns(flights)
    return FillValues.exact_medians(flights, numeric_cols).apply(
        flights.select("row_id", *numeric_cols), count_as="n_filled"
    )


def impute_with_train_medians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the numeric features of all flights with medians from the earliest 80% to avoid data leakage.

    The medians are saved to ``<output>/medians`` and can be read with ``FillValues.load``.
    """
    output = output or scratch_path(spark, "train-medians")
    features = ["flight_duration", "delay_lastaircraft", "aircraft_age"]
    split = ordered_split(
        load_flights(spark, data_dir), TIME_ORDER, ORDERED_TRAIN_FRACTION
    )
    split_df = materialize(
        split.rows.select("row_id", SPLIT, TARGET, *features), "split-flights"
    )
    medians = FillValues.exact_medians(split_df.filter(col(SPLIT) == TRAIN), features)
    medians.save(spark, f"{output}/medians")
    return medians.apply(split_df)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weather medians after joining to flights, so airports are weighted by traffic."""
    summaries = summarize(
        join_weather_both_ends(spark, data_dir), ROUTE_WEATHER_MEASURES, [0.5]
    )
    rows = [
        (name, summary.n, summary.n_missing, *summary.quantiles)
        for name, summary in summaries.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, n_values bigint, n_missing bigint, median double",
    )


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's weather, with missing values imputed by single-pass approximate medians."""
    enriched = join_weather_both_ends(spark, data_dir).select(
        "row_id", *ROUTE_WEATHER_MEASURES
    )
    return FillValues.approximate_medians(enriched, ROUTE_WEATHER_MEASURES).apply(
        enriched, count_as="n_filled"
    )
