"""Date parsing and normalization for feeds that use different date formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull

from aerolag.functions.dates import (
    ISO_FORMAT,
    ISO_ONLY,
    matching_date_format,
    strict_date,
)
from aerolag.operators.lookup import fits_broadcast, lookup_join
from aerolag.runtime import run_concurrently, materialize, scratch_path
from aerolag.sources.output import store
from aerolag.sources.tables import FLIGHTS, WEATHER, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DateFormats:
    """Accepted date formats for each input. The first matching format is used."""

    flights: Sequence[str] = ISO_ONLY
    weather: Sequence[str] = ISO_ONLY

    def align(
        self, flights: DataFrame, weather: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Normalize dates in both inputs to ``yyyy-MM-dd``. Unparseable values are kept so they can be reported."""
        return _normalize_date_column(
            flights, "flightdate", self.flights
        ), _normalize_date_column(weather, "obs_date", self.weather)


SUPPLIER_DATES = DateFormats(
    flights=(ISO_FORMAT, "MM/dd/yyyy", "yyyyMMdd"), weather=(ISO_FORMAT, "yyyyMMdd")
)


def align_input_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: DateFormats = SUPPLIER_DATES,
) -> DataFrame:
    """Return each flight's parsed date, source date format and count of matching weather rows at both airports.

    Both inputs are written under ``output`` with parsed dates, and the number of unparseable dates is logged.
    """
    output = output or scratch_path(spark, "dates")

    def parse_and_store(table: Table, column: str, formats: Sequence[str]) -> DataFrame:
        df = table.load(spark, data_dir)
        parsed_date = strict_date(column, formats)
        n_invalid = df.filter(isnotnull(column) & isnull(parsed_date)).count()
        log.log(
            logging.WARNING if n_invalid else logging.INFO,
            "%d dates of %s fit no format",
            n_invalid,
            table.name,
        )
        parsed_df = df.withColumn(
            "date_format", matching_date_format(column, formats)
        ).withColumn(column, parsed_date)
        return store(parsed_df, f"{output}/{table.name}")

    flights, weather = run_concurrently(
        spark,
        lambda: parse_and_store(FLIGHTS, "flightdate", dates.flights),
        lambda: parse_and_store(WEATHER, "obs_date", dates.weather),
    )
    weather_counts = materialize(
        weather.dropna(subset="obs_date").groupBy("obs_date", "airport_id").count(),
        "reports",
    )
    can_broadcast = fits_broadcast(weather_counts)
    count_cols = {"arr_airport": "n_weather", "dep_airport": "n_weather_dep"}
    for airport_col, count_col in count_cols.items():
        join_keys = ["flightdate", airport_col]
        flights = lookup_join(
            flights,
            weather_counts.toDF(*join_keys, count_col),
            join_keys,
            match_nulls=True,
            small=can_broadcast,
        ).fillna(0, count_col)
    return flights.select("row_id", "flightdate", "date_format", *count_cols.values())


def _normalize_date_column(
    df: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    if tuple(formats) == ISO_ONLY:
        return df
    return df.withColumn(
        column, coalesce(strict_date(column, formats).cast("string"), column)
    )
