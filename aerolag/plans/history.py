"""Features derived from an aircraft's earlier flights and from daily airport traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, struct, when

from aerolag.functions.sql_text import quoted
from aerolag.operators.columns import with_expressions
from aerolag.operators.lookup import fits_broadcast, lookup_join
from aerolag.operators.ordering import SLICE, OrderedGroups, with_row_number
from aerolag.plans.flights import (
    HUB_AIRPORTS,
    TARGET,
    TIME_ORDER,
    clipped_delay,
    load_flights,
)
from aerolag.plans.weather import ROUTE_WEATHER_MEASURES, DailyWeather
from aerolag.runtime import run_concurrently, materialize

AIRPORT_DAY_KEYS = ("flightdate", "dep_airport")

_HAS_AIRCRAFT_AND_DATE = "tail_number IS NOT NULL AND flightdate IS NOT NULL"
_FLIGHT_ORDER = f"if({_HAS_AIRCRAFT_AND_DATE}, CAST(flight_order AS INT), NULL)"


class AircraftHistory:
    """Window features over each aircraft's flights in time order.

    Call ``with_day_features`` after ``with_previous_delay``; it reuses the same shuffle. The partition
    key may be heavily skewed, as placeholder or null tail numbers can make up any share of the table.
    """

    def __init__(
        self,
        flights: DataFrame,
        order_by: Sequence[str] = TIME_ORDER,
        n_rows: int | None = None,
    ):
        self._groups = OrderedGroups.fit(flights, ["tail_number"], order_by, n_rows)

    def with_previous_delay(self, flights: DataFrame) -> DataFrame:
        """Set ``delay_lastaircraft`` to the preceding flight's unclipped delay, or 0 if it is unknown."""
        lagged = self._groups.previous(
            self._groups.sliced(flights), TARGET, "delay_lastaircraft"
        )
        delay_expr = "coalesce(if(tail_number IS NULL, NULL, delay_lastaircraft), 0)"
        return with_expressions(lagged, {"delay_lastaircraft": delay_expr})

    def departures_with_previous_delay(
        self, flights: DataFrame, airports: Sequence[str] | None
    ) -> DataFrame:
        """Apply ``with_previous_delay`` and keep the flights departing from ``airports`` (``None`` for all).

        The previous flight may have departed from any airport, so all flights are shuffled. To reduce
        shuffle size, flights from other airports carry only the columns needed to compute the lag.
        """
        if airports is None:
            return self.with_previous_delay(flights)
        window_columns = [*self._groups.keys, *self._groups.order, TARGET]
        detail_columns = [
            quoted(name)
            for name in flights.columns
            if name not in (*window_columns, "delay_lastaircraft")
        ]
        details = when(
            col("dep_airport").isin(*airports), struct(*detail_columns)
        ).alias("_details")
        departures = self.with_previous_delay(
            flights.select(*window_columns, details)
        ).filter(isnotnull("_details"))
        output_columns = dict.fromkeys([*flights.columns, "delay_lastaircraft", SLICE])
        return departures.select("*", "_details.*").select(*map(quoted, output_columns))

    def with_day_features(
        self, flights: DataFrame, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``flight_order`` and ``previousflights_delay`` per aircraft and day.

        ``previousflights_delay`` is the sum of ``delay_lastaircraft`` over the day's earlier legs.
        """
        running_sums = {"previousflights_delay": "delay_lastaircraft"}
        numbered = self._groups.running(
            flights, "flight_order", running_sums, within=["flightdate"], ties=ties
        )
        feature_exprs = {
            "flight_order": _FLIGHT_ORDER,
            "previousflights_delay": f"if({_HAS_AIRCRAFT_AND_DATE}, previousflights_delay, 0)",
        }
        return with_expressions(numbered.drop(SLICE), feature_exprs)


def with_history_features(
    flights: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Compute ``delay_lastaircraft``, ``flight_order`` and ``previousflights_delay`` for every flight."""
    history = AircraftHistory(flights, order_by)
    return history.with_day_features(history.with_previous_delay(flights))


def with_flight_order(flights: DataFrame) -> DataFrame:
    """Add only ``flight_order``, which is null if the tail number or date is missing."""
    numbered = with_row_number(
        flights,
        ["tail_number", "flightdate"],
        ["deptime_order", "row_id"],
        "flight_order",
    )
    return with_expressions(numbered, {"flight_order": _FLIGHT_ORDER})


def count_departures(flights: DataFrame) -> DataFrame:
    """Count all flights, and those with a tail number, per airport and day. Supports streaming input."""
    return (
        flights.dropna(subset=AIRPORT_DAY_KEYS)
        .groupBy(*AIRPORT_DAY_KEYS)
        .agg(
            count("*").alias("n_flights"),
            count("tail_number").alias("daily_departure_count"),
        )
    )


class DailyDepartures:
    """Lookup table for ``daily_departure_count``, used instead of a window to avoid shuffling the hub's rows."""

    def __init__(self, flights: DataFrame):
        self._counts = materialize(
            count_departures(flights).drop("n_flights"), "departures"
        )
        self._small = fits_broadcast(self._counts)

    def attach(self, flights: DataFrame) -> DataFrame:
        return lookup_join(flights, self._counts, AIRPORT_DAY_KEYS, small=self._small)


def previous_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with the arrival delay of its aircraft's previous flight, across days and airports."""
    flights = load_flights(spark, data_dir)
    lagged = AircraftHistory(flights).with_previous_delay(flights)
    return lagged.select("row_id", "tail_number", "flightdate", "delay_lastaircraft")


def aircraft_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's sequence number and cumulative prior delay per aircraft and day."""
    features = with_history_features(load_flights(spark, data_dir))
    return features.select(
        "row_id", "tail_number", "flightdate", "flight_order", "previousflights_delay"
    )


def daily_departure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with the count of same-day departures from its airport that have a tail number."""
    flights = load_flights(spark, data_dir)
    return DailyDepartures(flights).attach(flights.select("row_id", *AIRPORT_DAY_KEYS))


def hub_departure_context(
    spark: SparkSession, data_dir: str, airports: Sequence[str] = HUB_AIRPORTS
) -> DataFrame:
    """Return each hub departure with its aircraft's previous delay and the origin and destination weather."""
    flights = load_flights(spark, data_dir)
    history, weather = run_concurrently(
        spark,
        lambda: AircraftHistory(flights),
        lambda: DailyWeather.load(spark, data_dir),
    )
    routes = flights.select(
        *TIME_ORDER, "tail_number", "dep_airport", "arr_airport", TARGET
    )
    departures = history.departures_with_previous_delay(routes, airports)
    return weather.at_both_ends(departures.withColumn(TARGET, clipped_delay())).select(
        "row_id",
        "flightdate",
        "tail_number",
        "arr_airport",
        TARGET,
        "delay_lastaircraft",
        *ROUTE_WEATHER_MEASURES,
    )
