"""Data quality checks and profiling for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, isnull, max_by, struct

from aerolag.errors import InputError
from aerolag.functions.dates import strict_date
from aerolag.operators.columns import nan_to_null, numeric_columns
from aerolag.operators.correlation import correlations
from aerolag.operators.profiling import (
    approximate_distinct_counts,
    approximate_profile,
    exact_profile,
)
from aerolag.plans.flights import TARGET, clipped_delay, load_flights
from aerolag.plans.weather import DEPARTURE_SUFFIX, DailyWeather
from aerolag.runtime import scratch_path
from aerolag.sources.csv_files import write_summary_csv
from aerolag.sources.schemas import WEATHER_MEASURES
from aerolag.sources.tables import FLIGHTS, WEATHER

CATEGORY_CANDIDATES = (
    "flightdate",
    "airline",
    "tail_number",
    "dep_airport",
    "deptime_label",
    "arr_airport",
    "distance_type",
    "manufacturer",
    "aircraft_model",
)


def invalid_dates(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each date string in either input that is not a valid ``yyyy-MM-dd`` date, with its row count."""
    dates_df = flights.selectExpr(
        "'flights' AS source", "CAST(flightdate AS STRING) AS date_text"
    ).unionByName(weather.selectExpr("'weather' AS source", "obs_date AS date_text"))
    invalid_df = dates_df.filter(
        isnotnull("date_text") & isnull(strict_date("date_text"))
    )
    return invalid_df.groupBy("source", "date_text").agg(count("*").alias("n_rows"))


def require_valid_dates(invalid_df: DataFrame) -> None:
    """Raise ``InputError`` if the result of ``invalid_dates`` is not empty."""
    n_rows, example = invalid_df.agg(
        F.sum("n_rows"), max_by(struct("source", "date_text"), "n_rows")
    ).first()
    if n_rows:
        raise InputError(
            f"{n_rows} rows have an invalid date, such as {example.date_text!r} in {example.source}"
        )


def check_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the malformed dates in flights and weather. With ``strict``, raise ``InputError`` if there are any."""
    invalid_df = invalid_dates(
        FLIGHTS.load(spark, data_dir), WEATHER.load(spark, data_dir)
    )
    if strict:
        require_valid_dates(invalid_df)
    return invalid_df


def check_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights' (date, airport) join keys whose weather is missing, duplicated or conflicting."""
    endpoints_expr = "array(struct(dep_airport AS airport, true AS departs), struct(arr_airport AS airport, false AS departs))"
    flight_keys = (
        load_flights(spark, data_dir)
        .filter("flightdate IS NOT NULL")
        .selectExpr("flightdate", f"inline({endpoints_expr})")
        .groupBy("flightdate", "airport")
        .agg(
            expr("count_if(departs) AS n_departures"),
            expr("count_if(NOT departs) AS n_arrivals"),
        )
    )
    weather_keys = (
        nan_to_null(WEATHER.load(spark, data_dir))
        .groupBy(strict_date("obs_date").alias("day"), "airport_id", *WEATHER_MEASURES)
        .count()
        .groupBy("day", "airport_id")
        .agg(F.sum("count").alias("n_weather_rows"), count("*").alias("n_versions"))
    )
    return (
        flight_keys.join(
            weather_keys, expr("flightdate = day AND airport <=> airport_id"), "left"
        )
        .fillna(0, ["n_weather_rows", "n_versions"])
        .filter("n_weather_rows != 1")
        .selectExpr(
            "flightdate",
            "airport",
            "CASE n_versions WHEN 0 THEN 'absent' WHEN 1 THEN 'repeated' ELSE 'conflicting' END AS problem",
            "n_weather_rows",
            "n_versions",
            "n_departures",
            "n_arrivals",
        )
    )


def write_profile(df: DataFrame, path: str) -> DataFrame:
    """Write the exact profile of all numeric columns as CSV, and return it."""
    profile = exact_profile(df, numeric_columns(df))
    write_summary_csv(profile, path)
    return profile


def profile_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw numeric flight column."""
    output = output or scratch_path(spark, "profile")
    return write_profile(FLIGHTS.load(spark, data_dir), f"{output}/flights_profile")


def profile_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw weather measure."""
    output = output or scratch_path(spark, "profile")
    return write_profile(WEATHER.load(spark, data_dir), f"{output}/weather_profile")


def approx_profile_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flights with approximate quartiles, so that only fixed-size sketches are shuffled."""
    flights = FLIGHTS.load(spark, data_dir)
    return approximate_profile(flights, numeric_columns(flights))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality, i.e. how many indicators one-hot encoding would create."""
    return approximate_distinct_counts(
        FLIGHTS.load(spark, data_dir), CATEGORY_CANDIDATES
    )


def delay_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each departure weather measure and arrival delay, per departure airport."""
    flights = (
        load_flights(spark, data_dir)
        .filter("dep_airport IS NOT NULL")
        .withColumn(TARGET, clipped_delay())
    )
    joined_df = DailyWeather.load(spark, data_dir).at_departure(
        flights.select("flightdate", "dep_airport", TARGET)
    )
    joined_df = joined_df.withColumnsRenamed(
        {name + DEPARTURE_SUFFIX: name for name in WEATHER_MEASURES}
    )
    correlations_df = correlations(
        joined_df, [(name, TARGET) for name in WEATHER_MEASURES], by=["dep_airport"]
    )
    return correlations_df.selectExpr(
        "dep_airport", "col_a AS measure", "n_pairs", "corr"
    )
