"""Incrementally update the aircraft history feature table as new flight batches arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct

from aerolag.operators.lookup import lookup_join, disable_broadcast
from aerolag.plans.flights import normalize_flights, with_part_of_day
from aerolag.plans.history import with_history_features
from aerolag.plans.ingestion import FLIGHT_FEED
from aerolag.runtime import run_concurrently, materialize, scratch_path
from aerolag.sources.keyed_table import KeyedTable, partition_by_month
from aerolag.sources.tables import FLIGHT_LINES, FLIGHTS

MERGE_KEYS = ("source", "row_id")
HISTORY_FEATURES = ("delay_lastaircraft", "flight_order", "previousflights_delay")

_INPUT_COLUMNS = (
    *MERGE_KEYS,
    "tail_number",
    "flightdate",
    "deptime_order",
    "arr_delay",
)
_HISTORY_SCHEMA = (
    "source string, row_id bigint, tail_number string, flightdate date, deptime_order int, arr_delay double, "
    "delay_lastaircraft double, flight_order int, previousflights_delay double"
)


def history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the ``<output>/aircraft_history`` table, partitioned by month.

    It holds the features and the input columns needed to recompute them.
    """
    return KeyedTable(
        spark,
        f"{output}/aircraft_history",
        _HISTORY_SCHEMA,
        MERGE_KEYS,
        partition_by_month("flightdate"),
    )


def initialize_history(table: KeyedTable, flights: DataFrame) -> None:
    """Run the initial load from ``flights`` if the table does not exist yet."""
    if not table.exists():
        table.create(_compute_features(_select_inputs(flights, FLIGHTS.name)))


def upsert_delivery(table: KeyedTable, batch: DataFrame, source: str) -> None:
    """Insert the new flights in ``batch`` and update the existing flights whose features change.

    Flights are keyed by ``source`` and ``row_id``, so the merge is idempotent.
    For each aircraft, only flights on or after the date of its earliest incoming flight are recomputed.
    """
    existing = table.read()
    incoming = _select_inputs(batch, source)
    inserts = incoming.join(
        disable_broadcast(existing.filter(col("source") == source)),
        list(MERGE_KEYS),
        "left_anti",
    )
    affected = materialize(
        _find_affected_flights(existing, incoming).unionByName(
            inserts, allowMissingColumns=True
        ),
        "involved-flights",
    )
    is_changed = f"is_context IS NOT TRUE AND NOT (struct({', '.join(HISTORY_FEATURES)}) <=> before)"
    table.upsert(
        _compute_features(affected)
        .filter(is_changed)
        .select(*_INPUT_COLUMNS, *HISTORY_FEATURES)
    )


def _find_affected_flights(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing flights that may change, with their current features in the ``before`` struct.

    Each aircraft's last flight before that range is included as a context row, because it supplies
    the lagged delay for the first affected flight.
    """
    first_days = incoming.groupBy("tail_number").agg(
        F.min("flightdate").alias("first_new_day")
    )
    candidates = lookup_join(existing, first_days, ["tail_number"], how="inner")
    # Null dates sort last for both existing and incoming flights.
    is_earlier = expr(
        "flightdate IS NOT NULL AND (first_new_day IS NULL OR flightdate < first_new_day)"
    )
    affected = candidates.filter(~is_earlier).select(
        *_INPUT_COLUMNS, struct(*HISTORY_FEATURES).alias("before")
    )
    sort_key = struct(
        "flightdate",
        isnull("deptime_order"),
        "deptime_order",
        _is_delivered(),
        *MERGE_KEYS,
    )
    # max_by on a struct requires a sort, so find the last day first and sort only that day's flights.
    last_days = (
        candidates.filter(is_earlier)
        .groupBy("tail_number")
        .agg(F.max("flightdate").alias("flightdate"))
    )
    context_rows = (
        lookup_join(
            existing,
            materialize(last_days, "last-days"),
            ["tail_number", "flightdate"],
            how="inner",
        )
        .groupBy("tail_number")
        .agg(max_by(struct(*_INPUT_COLUMNS), sort_key).alias("flight"))
        .select("flight.*", lit(True).alias("is_context"))
    )
    return affected.unionByName(context_rows, allowMissingColumns=True)


def _select_inputs(flights: DataFrame, source: str) -> DataFrame:
    return (
        with_part_of_day(normalize_flights(flights))
        .withColumn("source", lit(source))
        .select(*_INPUT_COLUMNS)
    )


def _is_delivered() -> Column:
    """Flag flights from incremental batches, which sort after the initial load within a part of the day."""
    return col("source") != FLIGHTS.name


def _compute_features(flights: DataFrame) -> DataFrame:
    order_by = ("flightdate", "deptime_order", "is_delivered", *MERGE_KEYS)
    return with_history_features(
        flights.withColumn("is_delivered", _is_delivered()), order_by
    ).drop("is_delivered")


def merge_new_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the incoming flight batch into the history features in ``<output>/aircraft_history``."""
    table = history_table(spark, output or scratch_path(spark, "merge"))
    _, batch = run_concurrently(
        spark,
        lambda: initialize_history(table, FLIGHTS.load(spark, data_dir)),
        lambda: materialize(FLIGHT_FEED.accepted(spark, data_dir), "delivery"),
    )
    upsert_delivery(table, batch, FLIGHT_LINES.name)
    return table.read().select(
        *MERGE_KEYS, "tail_number", "flightdate", *HISTORY_FEATURES
    )
