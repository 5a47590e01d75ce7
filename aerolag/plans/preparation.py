"""Preprocessing job: build the model-ready feature table from raw flights and airport weather.

The result depends on the order of these steps:

1. Sample the flights, so that "previous flight" means the previous sampled one.
2. Look up each aircraft's previous delay across all airports, before delays are clipped.
3. Clip the target and join the arrival and departure weather.
4. Impute missing numeric values, including the target, with medians over all airports.
5. Filter to departures from the selected airports.
6. Derive the daily features from the remaining rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolag.functions.categories import decode_indicator, indicator_names
from aerolag.functions.sql_text import quoted
from aerolag.operators.columns import numeric_columns
from aerolag.operators.correlation import correlation_matrix
from aerolag.operators.imputation import FillValues
from aerolag.operators.one_hot import Vocabulary
from aerolag.operators.ordering import ascending
from aerolag.operators.profiling import missing_counts
from aerolag.operators.splitting import exact_sample
from aerolag.plans.cleaning import calendar_columns
from aerolag.plans.dates import DateFormats
from aerolag.plans.flights import (
    HUB_AIRPORTS,
    ONE_HOT_COLUMNS,
    SAMPLE_FRACTION,
    SEED,
    TARGET,
    TIME_ORDER,
    EXCLUDED_COLUMNS,
    clipped_delay,
    normalize_flights,
    with_part_of_day,
)
from aerolag.plans.history import AircraftHistory, DailyDepartures
from aerolag.plans.ingestion import FLIGHT_FEED, WEATHER_FEED, Dialect
from aerolag.plans.quality import invalid_dates, require_valid_dates, write_profile
from aerolag.plans.weather import DailyWeather, temperature_range
from aerolag.runtime import cached, run_concurrently, materialize, scratch_path
from aerolag.sources.csv_files import sort_for_write, write_csv, write_summary_csv
from aerolag.sources.labelled import read_labelled
from aerolag.sources.output import store
from aerolag.sources.tables import (
    FLIGHT_LINES,
    FLIGHTS,
    WEATHER,
    WEATHER_LINES,
    require_input_exists,
)

log = logging.getLogger(__name__)

INDICATORS = "indicators"
N_CORRELATION_COLUMNS = 16
PREVIEW_ROWS = 5
PREPARED_ORDER = (*TIME_ORDER, "flight_order")


@dataclass(frozen=True)
class Scope:
    """The flights to prepare: a seeded sample, filtered to departures from ``airports`` (``None`` for all)."""

    fraction: float = SAMPLE_FRACTION
    airports: Sequence[str] | None = HUB_AIRPORTS
    seed: int = SEED

    def draw(self, flights: DataFrame) -> tuple[DataFrame, int]:
        """Return the sampled flights and their row count.

        Unless ``fraction`` is 1, the sample is materialized so that later passes scan only its rows.
        """
        if self.fraction == 1:
            return flights, flights.count()
        sample = exact_sample(flights, self.fraction, self.seed)
        return (
            materialize(flights.where(sample.drawn), "sampled-flights"),
            sample.n_drawn,
        )

    def departures(self, flights: DataFrame) -> DataFrame:
        return (
            flights
            if self.airports is None
            else flights.where(col("dep_airport").isin(*self.airports))
        )


HUB_SAMPLE = Scope()
WHOLE_NETWORK = Scope(fraction=1, airports=None)


@dataclass(frozen=True)
class StoredFit:
    """Fitted medians and one-hot vocabulary. Reuse them on new flights to match a trained model's feature schema."""

    medians: FillValues
    vocabulary: Vocabulary

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> StoredFit:
        """Load the artifacts that a preparation run wrote to ``output``."""
        for name in ("medians", "vocabulary"):
            require_input_exists(spark, f"{output}/{name}", name)
        vocabulary = Vocabulary.load(spark, ONE_HOT_COLUMNS, f"{output}/vocabulary")
        return cls(FillValues.load(spark, f"{output}/medians"), vocabulary)

    def save(self, output: str) -> None:
        self.medians.save(self.vocabulary.table.sparkSession, f"{output}/medians")
        store(self.vocabulary.table, f"{output}/vocabulary")


def build_features(
    flights: DataFrame,
    weather: DataFrame,
    scope: Scope,
    medians: FillValues | None = None,
) -> tuple[DataFrame, FillValues]:
    """Return the feature table and the imputation medians. ``indicators`` lists each row's active one-hot indicators.

    The flights are shuffled once, by aircraft, before the weather join widens the rows. Medians
    and daily counts do not depend on aircraft history, so they are computed in separate passes
    that shuffle only partial aggregates.
    """
    spark = flights.sparkSession
    (sampled, n_sampled), daily_weather = run_concurrently(
        spark,
        lambda: scope.draw(
            with_part_of_day(normalize_flights(flights.drop(*EXCLUDED_COLUMNS)))
        ),
        lambda: DailyWeather.of(weather.drop(*EXCLUDED_COLUMNS)),
    )

    def clip_and_join_weather(df: DataFrame) -> DataFrame:
        return daily_weather.at_both_ends(df.withColumn(TARGET, clipped_delay()))

    def build_history() -> tuple[AircraftHistory, DataFrame]:
        history = AircraftHistory(sampled, n_rows=n_sampled)
        return history, history.departures_with_previous_delay(sampled, scope.airports)

    all_airports_df = clip_and_join_weather(sampled)
    columns_to_impute = numeric_columns(
        all_airports_df, exclude={"deptime_order", "delay_lastaircraft"}
    )
    fill_values, daily_counts, (history, departures) = run_concurrently(
        spark,
        lambda: medians or FillValues.exact_medians(all_airports_df, columns_to_impute),
        lambda: DailyDepartures(scope.departures(all_airports_df)),
        build_history,
    )

    imputed_df = fill_values.apply(clip_and_join_weather(departures))
    # Duplicate weather reports fan a flight out into several rows, so break ties on the weather columns.
    weather_columns = all_airports_df.columns[len(sampled.columns) :]
    features_df = daily_counts.attach(
        history.with_day_features(imputed_df, ties=weather_columns)
    )
    derived_columns = {
        "tempdiff": temperature_range(),
        INDICATORS: indicator_names(ONE_HOT_COLUMNS),
    }
    return (
        features_df.withColumns(calendar_columns() | derived_columns).drop(
            *ONE_HOT_COLUMNS
        ),
        fill_values,
    )


def build_prepared_table(
    spark: SparkSession, data_dir: str, scope: Scope = HUB_SAMPLE
) -> DataFrame:
    """Return the prepared table for ``data_dir`` as a lazy DataFrame, for jobs that need no output files."""
    flights, weather = run_concurrently(
        spark,
        lambda: FLIGHTS.load(spark, data_dir),
        lambda: WEATHER.load(spark, data_dir),
    )
    return build_features(flights, weather, scope)[0]


def compute_correlation_matrix(prepared: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric columns among the first ``N_CORRELATION_COLUMNS``."""
    return correlation_matrix(
        prepared, numeric_columns(prepared, among_first=N_CORRELATION_COLUMNS)
    )


def get_first_prepared_rows(prepared: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    return prepared.orderBy(*ascending(PREPARED_ORDER)).limit(n)


def features_path(output: str) -> str:
    """Return the path of the Parquet feature table that preparation writes and training reads."""
    return f"{output}/features"


def run_preparation(
    spark: SparkSession,
    flights_path: str,
    weather_path: str,
    output: str,
    scope: Scope = HUB_SAMPLE,
    strict_dates: bool = False,
    dates: DateFormats = DateFormats(),
    artifacts: StoredFit | None = None,
) -> DataFrame:
    """Preprocess the stored flight and weather tables and return the prepared table.

    Writes, under ``output``:

    - ``features``: the prepared table as Parquet, with each row's active indicators as an array
    - ``prepared_csv``: the same rows sorted by time, with one boolean column per indicator
    - ``medians`` and ``vocabulary``: the fitted ``StoredFit``, unless ``artifacts`` is given
    - ``flights_profile``, ``weather_profile``, ``invalid_dates`` and ``correlations``
    """
    flights, weather = dates.align(
        FLIGHTS.read(spark, flights_path), WEATHER.read(spark, weather_path)
    )
    if strict_dates:
        require_valid_dates(invalid_dates(flights, weather))
    prepared, _ = run_concurrently(
        spark,
        lambda: _prepare_and_write(flights, weather, output, scope, artifacts),
        lambda: _report_invalid_dates(flights, weather, f"{output}/invalid_dates"),
    )
    return prepared


def run_csv_preparation(
    spark: SparkSession,
    flights_path: str,
    weather_path: str,
    output: str,
    scope: Scope = HUB_SAMPLE,
    dialect: Dialect = Dialect(),
    artifacts: StoredFit | None = None,
) -> DataFrame:
    """Like ``run_preparation``, but for raw CSV input. Also writes the typed inputs and quarantined records."""
    flights, weather = ingest_deliveries(
        spark, flights_path, weather_path, output, dialect
    )
    return _prepare_and_write(flights, weather, output, scope, artifacts)


def ingest_deliveries(
    spark: SparkSession,
    flights_path: str,
    weather_path: str,
    output: str,
    dialect: Dialect = Dialect(),
) -> tuple[DataFrame, DataFrame]:
    """Ingest the raw CSV files and return the accepted flights and weather in the schema ``build_features`` expects.

    See ``Feed.ingest`` for the output files.
    """
    require_input_exists(spark, flights_path, FLIGHTS.name)
    require_input_exists(spark, weather_path, WEATHER.name)
    flights, weather = run_concurrently(
        spark,
        lambda: FLIGHT_FEED.ingest(spark, flights_path, output, dialect),
        lambda: WEATHER_FEED.ingest(spark, weather_path, output, dialect),
    )
    return flights, weather.drop(WEATHER_FEED.id_column).withColumn(
        "obs_date", col("obs_date").cast("string")
    )


def _prepare_and_write(
    flights: DataFrame,
    weather: DataFrame,
    output: str,
    scope: Scope,
    artifacts: StoredFit | None,
) -> DataFrame:
    def build_and_write_features() -> tuple[DataFrame, FillValues]:
        features_df, fill_values = build_features(
            flights, weather, scope, artifacts and artifacts.medians
        )
        return store(features_df, features_path(output)), fill_values

    spark = flights.sparkSession
    (prepared, medians), _, _ = run_concurrently(
        spark,
        build_and_write_features,
        lambda: write_profile(flights, f"{output}/flights_profile"),
        lambda: write_profile(weather, f"{output}/weather_profile"),
    )
    run_concurrently(
        spark,
        lambda: artifacts or medians.save(spark, f"{output}/medians"),
        lambda: _write_wide_csv(prepared, output, artifacts and artifacts.vocabulary),
        lambda: _write_correlations(prepared, f"{output}/correlations"),
        lambda: log.info(
            "First prepared rows:\n%s",
            get_first_prepared_rows(prepared).toPandas().to_string(),
        ),
    )
    return prepared


def restore_category_columns(prepared: DataFrame) -> DataFrame:
    """Decode ``indicators`` back into the original categorical columns."""
    n_columns = len(ONE_HOT_COLUMNS)
    return prepared.withColumns(
        {
            name: decode_indicator(INDICATORS, name, n_columns)
            for name in ONE_HOT_COLUMNS
        }
    )


def _write_wide_csv(
    prepared: DataFrame, output: str, vocabulary: Vocabulary | None = None
) -> None:
    """Write the one-hot encoded table as CSV, sorting before encoding to keep the shuffled rows narrow."""
    narrow_df = restore_category_columns(prepared).drop(INDICATORS)
    vocabulary = vocabulary or Vocabulary.fit(
        narrow_df, ONE_HOT_COLUMNS, f"{output}/vocabulary"
    )
    write_csv(
        vocabulary.widen(sort_for_write(narrow_df, PREPARED_ORDER)),
        f"{output}/prepared_csv",
    )


def _report_invalid_dates(flights: DataFrame, weather: DataFrame, path: str) -> None:
    with cached(invalid_dates(flights, weather)) as invalid_df:
        write_csv(invalid_df, path)
        for source, n_rows in invalid_df.groupBy("source").sum("n_rows").collect():
            log.warning(
                "%d rows of %s have an invalid date, which counts as missing; see %s",
                n_rows,
                source,
                path,
            )


def _write_correlations(prepared: DataFrame, path: str) -> None:
    if prepared.isEmpty():
        log.warning("No flight was kept, so no correlations are written")
    else:
        write_summary_csv(compute_correlation_matrix(prepared), path)


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table for sampled hub departures. See ``run_preparation`` for the output files."""
    output = output or scratch_path(spark, "preparation")
    return run_preparation(
        spark, FLIGHTS.path_in(data_dir), WEATHER.path_in(data_dir), output
    )


def prepare_features_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table for sampled hub departures from raw CSV input."""
    output = output or scratch_path(spark, "preparation")
    return run_csv_preparation(
        spark, FLIGHT_LINES.path_in(data_dir), WEATHER_LINES.path_in(data_dir), output
    )


def fit_network_preprocessing(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[DataFrame, Vocabulary]:
    """Fit ``StoredFit`` on the whole network and save them to ``output``.

    Returns the prepared table as a lazy DataFrame, and the vocabulary.
    """
    flights = FLIGHTS.load(spark, data_dir)
    (prepared, medians), vocabulary = run_concurrently(
        spark,
        lambda: build_features(flights, WEATHER.load(spark, data_dir), WHOLE_NETWORK),
        lambda: Vocabulary.fit(flights, ONE_HOT_COLUMNS, f"{output}/vocabulary"),
    )
    medians.save(spark, f"{output}/medians")
    return prepared, vocabulary


def prepare_features_all_airports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table for the whole network, using unsampled aircraft histories.

    ``<output>/prepared_wide`` has the returned columns followed by one boolean column per indicator.
    It is written as Parquet, where a boolean takes one bit per row and unused columns are pruned on read.
    The medians and vocabulary are saved alongside it for ``StoredFit``.
    """
    output = output or scratch_path(spark, "preparation")
    prepared, vocabulary = fit_network_preprocessing(spark, data_dir, output)
    wide_df = vocabulary.store_wide(
        restore_category_columns(prepared), f"{output}/prepared_wide"
    )
    return wide_df.select(*map(quoted, prepared.columns))


def read_prepared_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``<output>/prepared_csv`` and read it back with an inferred schema, as an experiment would.

    Dates are read as strings, each indicator as a boolean column, and tokens such as ``N/A`` as null.
    """
    output = output or scratch_path(spark, "preparation")
    _write_wide_csv(
        materialize(build_prepared_table(spark, data_dir), "features"), output
    )
    return read_labelled(spark, f"{output}/prepared_csv", TARGET)


def preview_prepared_rows(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` prepared rows in output order, without writing the output files."""
    return get_first_prepared_rows(build_prepared_table(spark, data_dir), n)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap data: pairwise correlations of the prepared table's leading numeric columns."""
    return compute_correlation_matrix(build_prepared_table(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each prepared column's null count and the rows that training drops because of that column alone."""
    prepared = build_prepared_table(spark, data_dir, WHOLE_NETWORK).drop(
        "row_id", INDICATORS
    )
    return missing_counts(prepared, prepared.columns)
