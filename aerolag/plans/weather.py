"""Join daily airport weather to flights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolag.functions.dates import strict_date
from aerolag.operators.columns import nan_to_null
from aerolag.operators.lookup import fits_broadcast, lookup_join
from aerolag.plans.flights import normalize_flights
from aerolag.sources.schemas import WEATHER_MEASURES
from aerolag.sources.tables import FLIGHTS, WEATHER

DEPARTURE_SUFFIX = "_dep"
ARRIVAL_SUFFIX = "_arr"
ROUTE_WEATHER_MEASURES = (
    *WEATHER_MEASURES,
    *(name + DEPARTURE_SUFFIX for name in WEATHER_MEASURES),
)


@dataclass(frozen=True)
class DailyWeather:
    """Weather observations with a valid date, and whether they are small enough to broadcast.

    Joins are left joins, so unmatched flights get null weather columns. They are also null-safe: a
    null airport matches a null ``airport_id``. Duplicate (date, airport) keys fan out the matching
    flights; they are not deduplicated because nothing identifies the correct report.
    """

    observations: DataFrame
    small: bool

    @classmethod
    def of(cls, weather: DataFrame) -> DailyWeather:
        valid_df = (
            nan_to_null(weather)
            .withColumn("flightdate", strict_date("obs_date"))
            .filter("flightdate IS NOT NULL")
        )
        return cls(valid_df, fits_broadcast(valid_df))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> DailyWeather:
        return cls.of(WEATHER.load(spark, data_dir))

    def at_arrival(self, flights: DataFrame) -> DataFrame:
        """Join the arrival airport's weather, adding the suffix ``_arr`` only to column names that collide."""
        colliding_columns = [name for name in self._columns if name in flights.columns]
        return self._attach(
            flights,
            "arr_airport",
            {name: name + ARRIVAL_SUFFIX for name in colliding_columns},
        )

    def at_departure(self, flights: DataFrame) -> DataFrame:
        """Join the departure airport's weather, adding the suffix ``_dep`` to its columns."""
        return self._attach(
            flights,
            "dep_airport",
            {name: name + DEPARTURE_SUFFIX for name in self._columns},
        )

    def at_both_ends(self, flights: DataFrame) -> DataFrame:
        return self.at_departure(self.at_arrival(flights))

    @property
    def _columns(self) -> list[str]:
        return [name for name in self.observations.columns if name != "flightdate"]

    def _attach(
        self, flights: DataFrame, airport_column: str, rename_map: dict[str, str]
    ) -> DataFrame:
        lookup_df = self.observations.withColumn(
            airport_column, col("airport_id")
        ).withColumnsRenamed(rename_map)
        return lookup_join(
            flights,
            lookup_df,
            ["flightdate", airport_column],
            match_nulls=True,
            small=self.small,
        )


def temperature_range() -> Column:
    """Return the ``tempdiff`` expression: daily maximum minus minimum temperature at the arrival airport."""
    return col("tmax") - col("tmin")


def enrich_routes(flights: DataFrame, weather: DailyWeather) -> DataFrame:
    """Return each raw flight's route joined with its arrival and departure weather."""
    routes = normalize_flights(
        flights.select("row_id", "flightdate", "dep_airport", "arr_airport")
    )
    return weather.at_both_ends(routes).withColumn("tempdiff", temperature_range())


def join_weather_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every flight with the daily weather at its arrival airport and its departure airport (suffix ``_dep``)."""
    return enrich_routes(
        FLIGHTS.load(spark, data_dir), DailyWeather.load(spark, data_dir)
    )
