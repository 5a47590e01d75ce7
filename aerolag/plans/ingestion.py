"""Ingest CSV feeds into typed tables and export flights as CSV."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerolag.operators.columns import require_columns
from aerolag.plans.dates import DateFormats
from aerolag.plans.flights import TIME_ORDER, load_flights
from aerolag.runtime import (
    run_concurrently,
    map_concurrently,
    scratch_path,
    repartition_small_input,
)
from aerolag.sources import schemas
from aerolag.sources.csv_cells import CsvCells, validate_by_header
from aerolag.sources.csv_files import (
    sort_for_write,
    read_csv,
    read_lines,
    with_file_position,
    write_csv,
)
from aerolag.sources.csv_inference import resolve_layout_from_headers, infer_columns
from aerolag.sources.csv_lines import (
    ACCEPTED,
    SKIPPED,
    CsvLayout,
    get_accepted_records,
    parse_lines,
    get_rejected_lines,
    nullify_accepted_text,
)
from aerolag.sources.output import store
from aerolag.sources.staging import staged
from aerolag.sources.tables import FLIGHT_LINES, FLIGHTS, WEATHER, WEATHER_LINES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a supplier whose files differ from the declared layout.

    With ``follow_header``, columns are resolved from each file's header, so files may have different
    columns in any order.
    """

    follow_header: bool = False
    dates: DateFormats = DateFormats()


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed definition: its raw lines table, layout and target table."""

    lines: Table
    layout: CsvLayout
    table: Table
    id_column: str
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    def parse(
        self, spark: SparkSession, path: str, dialect: Dialect = Dialect()
    ) -> DataFrame:
        """Parse every line and add its validation status. ``path`` holds CSV files or a raw lines table."""
        lines = repartition_small_input(read_lines(spark, path, self.lines))
        layout = self.layout
        if dialect.follow_header:
            lines, layout = resolve_layout_from_headers(
                lines, layout.record, self.header_aliases
            )
        return parse_lines(
            lines, replace(layout, date_formats=getattr(dialect.dates, self.table.name))
        )

    def accepted(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the feed's valid, typed records from ``data_dir`` without writing any output."""
        return get_accepted_records(
            self.parse(spark, self.lines.path_in(data_dir)), self.id_column
        )

    def ingest(
        self, spark: SparkSession, path: str, output: str, dialect: Dialect = Dialect()
    ) -> DataFrame:
        """Write valid records to ``<output>/<table>`` and rejected lines to ``<output>/<table>_quarantine``."""
        with staged(
            nullify_accepted_text(self.parse(spark, path, dialect)), "parsed-lines"
        ) as parsed:
            records = get_accepted_records(parsed, self.id_column)
            require_columns(
                records, self.table.required, f"The {self.table.name} delivery {path}"
            )
            stored_records, _, status_counts = run_concurrently(
                spark,
                lambda: store(records, f"{output}/{self.table.name}"),
                lambda: store(
                    get_rejected_lines(parsed), f"{output}/{self.table.name}_quarantine"
                ),
                lambda: dict(parsed.groupBy("verdict").count().collect()),
            )
        _log_validation_counts(path, status_counts)
        return stored_records


def _log_validation_counts(path: str, counts: Mapping[str, int]) -> None:
    rejected_counts = {
        reason: n
        for reason, n in Counter(counts).most_common()
        if reason not in (ACCEPTED, SKIPPED)
    }
    reasons = "".join(
        f", {n} for a bad {reason}" for reason, n in rejected_counts.items()
    )
    log_fn = log.warning if rejected_counts else log.info
    log_fn(
        "%s: %d lines accepted, %d rejected%s",
        path,
        counts.get(ACCEPTED, 0),
        sum(rejected_counts.values()),
        reasons,
    )


FLIGHT_FEED = CsvFeed(
    FLIGHT_LINES, CsvLayout("FlightDate,", schemas.FLIGHT_RECORD), FLIGHTS, "row_id"
)
WEATHER_FEED = CsvFeed(
    WEATHER_LINES,
    CsvLayout("time,", schemas.WEATHER_RECORD),
    WEATHER,
    "line_id",
    {"time": "obs_date"},
)
_FEEDS = (FLIGHT_FEED, WEATHER_FEED)


def ingest_flights_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw flight lines into a typed table and quarantine invalid lines."""
    return FLIGHT_FEED.ingest(
        spark, FLIGHT_LINES.path_in(data_dir), output or scratch_path(spark, "ingest")
    )


def ingest_weather_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw weather lines into a typed table and quarantine invalid lines."""
    return WEATHER_FEED.ingest(
        spark, WEATHER_LINES.path_in(data_dir), output or scratch_path(spark, "ingest")
    )


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rejected lines of both feeds, with their reasons, to ``<output>/quarantine`` and return them."""
    output = output or scratch_path(spark, "rejected")
    rejected = {
        feed.lines.name: get_rejected_lines(
            feed.parse(spark, feed.lines.path_in(data_dir))
        )
        for feed in _FEEDS
    }
    return store(_union_with_source(rejected), f"{output}/quarantine")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of each column in both feeds from a full scan of their lines."""
    columns = {
        feed.lines.name: infer_columns(
            repartition_small_input(feed.lines.load(spark, data_dir)), feed.layout
        )
        for feed in _FEEDS
    }
    return _union_with_source(columns).drop("n_boolean")


def load_by_header(
    spark: SparkSession, path: str, output: str, table_name: str
) -> DataFrame:
    """Load CSV files or a raw lines table without a declared schema, and return one row per field.

    Writes a typed table with the union of all files' columns to ``<output>/<table_name>``, and rejected
    lines to ``<output>/<table_name>_quarantine``.
    """
    validated = validate_by_header(
        repartition_small_input(
            read_lines(spark, path, Table(table_name, schemas.LINES))
        )
    )
    cells = CsvCells(validated)
    run_concurrently(
        spark,
        lambda: store(cells.table(), f"{output}/{table_name}"),
        lambda: store(
            get_rejected_lines(validated), f"{output}/{table_name}_quarantine"
        ),
        lambda: _log_validation_counts(
            path, dict(validated.groupBy("verdict").count().collect())
        ),
    )
    return cells.listed()


def load_csv_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both feeds, taking column names from each file's header. See ``load_by_header``."""
    output, tables = output or scratch_path(spark, "ingest"), {
        feed.lines.name: feed.lines for feed in _FEEDS
    }

    def load_table(name: str) -> DataFrame:
        return load_by_header(spark, tables[name].path_in(data_dir), output, name)

    return _union_with_source(
        dict(zip(tables, map_concurrently(spark, load_table, tables)))
    )


def export_flights_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Write all flights to ``<output>/flights_csv`` in time order and return the rows read back.

    ``position`` is derived from the written files, so it reflects their actual row order. CSV is many times
    larger than the stored table, so files default to ``.csv.gz``; pass ``compression=None`` for plain CSV.
    """
    path = f"{output or scratch_path(spark, 'export')}/flights_csv"
    sorted_flights = sort_for_write(load_flights(spark, data_dir), TIME_ORDER).drop(
        "deptime_order"
    )
    write_csv(sorted_flights, path, compression)
    return with_file_position(read_csv(spark, path, sorted_flights.schema), "position")


def _union_with_source(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(source).alias("source"), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
