"""Streaming jobs that update weather, traffic and aircraft history features as flight records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from aerolag.plans.flights import PARTS_OF_DAY, normalize_flights, with_part_of_day
from aerolag.plans.history import AIRPORT_DAY_KEYS, count_departures
from aerolag.plans.weather import DailyWeather, enrich_routes
from aerolag.runtime import scratch_path
from aerolag.sources.keyed_table import (
    KeyedTable,
    partition_by_hash,
    partition_by_month,
)
from aerolag.sources.tables import FLIGHTS
from aerolag.streaming.runner import Pace

AIRCRAFT_PARTITIONS = 8

_DEPARTURES_SCHEMA = "flightdate date, dep_airport string, n_flights bigint, daily_departure_count bigint"
_AIRCRAFT_SCHEMA = (
    "tail_number string, n_flights bigint, last_row_id bigint, last_date date, last_airport string, "
    "last_flight_order int, next_delay_lastaircraft double, last_part int, batch_id bigint"
)
# The first three fields sort flights chronologically, so the max of this struct is the latest flight.
_LATEST_FIELDS = (
    "last_date",
    "last_part",
    "last_row_id",
    "last_airport",
    "next_delay_lastaircraft",
)


def stream_weather_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Enrich flights with departure and arrival weather and append them to ``<output>/enriched_flights``."""
    output = output or scratch_path(spark, "stream")
    flights = pace.follow(spark, FLIGHTS, data_dir)
    weather = DailyWeather.load(spark, data_dir)
    return pace.append(
        flights,
        lambda batch_df: enrich_routes(batch_df, weather),
        f"{output}/enriched_flights",
    )


def stream_daily_departures(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert daily flight counts per airport into ``<output>/daily_departures``, including late-arriving data."""
    output = output or scratch_path(spark, "stream")
    table = KeyedTable(
        spark,
        f"{output}/daily_departures",
        _DEPARTURES_SCHEMA,
        AIRPORT_DAY_KEYS,
        partition_by_month("flightdate"),
    )
    return pace.upsert(
        count_departures(normalize_flights(pace.follow(spark, FLIGHTS, data_dir))),
        table,
    )


def stream_aircraft_history(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each aircraft's latest flight and the delay propagated to its next flight in ``<output>/aircraft``.

    A streaming aggregation would need state per aircraft and day; this needs only one row per aircraft.
    Small batches write only the affected aircraft to ``<output>/aircraft-deltas`` for later compaction.
    """
    path = f"{output or scratch_path(spark, 'stream')}/aircraft"
    table = KeyedTable(
        spark,
        path,
        _AIRCRAFT_SCHEMA,
        ["tail_number"],
        partition_by_hash("tail_number", AIRCRAFT_PARTITIONS),
    )
    flights = pace.follow(spark, FLIGHTS, data_dir)
    return pace.accumulate(flights, _summarize_aircraft, _combine_aircraft, table).drop(
        "last_part"
    )


def _summarize_aircraft(flights: DataFrame) -> DataFrame:
    valid_df = with_part_of_day(normalize_flights(flights)).dropna(
        subset=["tail_number", "flightdate"]
    )
    flight_summaries_df = valid_df.selectExpr(
        "tail_number",
        "1L AS n_flights",
        "row_id AS last_row_id",
        "flightdate AS last_date",
        "arr_airport AS last_airport",
        "1 AS last_flight_order",
        "coalesce(arr_delay, 0) AS next_delay_lastaircraft",
        f"coalesce(deptime_order, {len(PARTS_OF_DAY)}) AS last_part",
    )
    return _combine_aircraft(flight_summaries_df)


def _combine_aircraft(summaries: DataFrame) -> DataFrame:
    """Merge summaries per day and then per aircraft. Both steps use partial aggregation to avoid skew on hot keys."""
    daily_df = summaries.groupBy("tail_number", "last_date").agg(
        F.sum("n_flights").alias("n_flights"),
        F.max(struct(*_LATEST_FIELDS)).alias("flight"),
        F.sum("last_flight_order").cast("int").alias("last_flight_order"),
    )
    aircraft_df = daily_df.groupBy("tail_number").agg(
        F.sum("n_flights").alias("n_flights"),
        F.max(struct("flight", "last_flight_order")).alias("day"),
    )
    return aircraft_df.select(
        "tail_number", "n_flights", "day.flight.*", "day.last_flight_order"
    )
