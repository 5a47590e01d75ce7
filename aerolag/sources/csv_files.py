"""CSV I/O: sorted exports that round-trip losslessly, and raw input files read as numbered lines."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from aerolag.errors import InputError
from aerolag.operators.lookup import lookup_join
from aerolag.operators.ordering import OrderedGroups, ascending
from aerolag.operators.skew import compute_task_count
from aerolag.runtime import materialize
from aerolag.sources import filesystem
from aerolag.sources.output import get_overwrite_writer
from aerolag.sources.tables import Table, require_input_exists

# Part file numbers are padded to five digits, so beyond this limit the names no longer sort correctly.
MAX_ORDERED_FILES = 100_000

# A record spanning more lines than this is assumed to come from two stray quotes and fails the read.
MAX_RECORD_LINES = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_for_write(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort ``df`` so that its output files, read in name order, are globally sorted by ``sort_columns``.

    End ``sort_columns`` with a unique column so that a skewed value is spread over several files.
    For large tables, the file count scales with the row count so that each file is sorted in memory.
    """
    sort_keys = ascending(sort_columns)
    n_files = compute_task_count(df.sparkSession, df.count())
    if (
        not n_files
        and int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_FILES
    ):
        return df.orderBy(*sort_keys)
    n_files = min(n_files or MAX_ORDERED_FILES, MAX_ORDERED_FILES)
    return df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(*sort_keys)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with RFC 4180 files with headers. Nulls and empty strings become empty fields."""
    get_overwrite_writer(df, path).csv(
        path, emptyValue="", compression=compression, **_CSV_OPTIONS
    )


def write_summary_csv(summary_df: DataFrame, path: str) -> None:
    """Write a single CSV file. Intended for small results with one row per column or metric, not per record."""
    write_csv(summary_df.coalesce(1), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )


def read_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from CSV files or a Parquet table of raw lines."""
    require_input_exists(spark, path, table.name)
    return (
        table.read(spark, path)
        if filesystem.is_parquet(spark, path)
        else read_text_lines(spark, path)
    )


def read_text_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as lines, numbered from 1 across all files in name order.

    If the files span several directories, ``file_name`` is the path relative to their common ancestor.
    """
    scan_df = spark.read.text(path, lineSep=line_end)
    directories = {
        posixpath.normpath(posixpath.dirname(file)) for file in scan_df.inputFiles()
    }
    file_name_sql = "_metadata.file_name"
    if len(directories) > 1:
        depth = (
            max(directory.count("/") for directory in directories)
            - posixpath.commonpath(directories).count("/")
            + 1
        )
        file_name_sql = f"substring_index(_metadata.file_path, '/', -{depth})"
    return with_file_position(
        scan_df.selectExpr(f"{file_name_sql} AS file_name", "value AS line_text"),
        "line_id",
    )


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files like ``read_text_lines``, but with one row per CSV record, including multiline records.

    A line starts a record if an even number of quotes precedes it, which keeps files splittable
    across tasks. Raises ``InputError`` if a file ends inside a quoted field.
    """
    n_quotes = regexp_count("line_text", lit('"'))
    lines_df = read_text_lines(spark, path)
    if lines_df.filter(n_quotes % 2 == 1).isEmpty():
        return lines_df
    if (
        unbalanced_file := lines_df.groupBy("file_name")
        .agg(F.sum(n_quotes).alias("n"))
        .filter("n % 2 = 1")
        .first()
    ):
        raise InputError(f"{unbalanced_file.file_name} ends inside a quoted field")

    # Re-read with LF as the only line separator to preserve carriage returns inside quoted fields.
    lines_df = read_text_lines(spark, path, line_end="\n").withColumn(
        "quotes", n_quotes
    )
    ordering = OrderedGroups.fit(lines_df, ["file_name"], ["line_id"])
    quote_counts_df = ordering.running(
        ordering.sliced(lines_df), "_line", {"quotes_before": "quotes"}
    )
    quote_counts_df = quote_counts_df.selectExpr(
        "*", "int((quotes_before + quotes) % 2 = 0) AS ends_record"
    )
    numbered_df = ordering.running(quote_counts_df, "_line", {"record": "ends_record"})
    record_lines = materialize(
        numbered_df.select("line_id", "file_name", "line_text", "record"),
        "record-lines",
    )
    record_lines = record_lines.groupBy("file_name", "record")
    if (
        oversized_record := record_lines.count()
        .filter(f"count > {MAX_RECORD_LINES}")
        .first()
    ):
        raise InputError(
            f"{oversized_record.file_name} has a quote that stays open for {oversized_record['count']} lines"
        )
    record_text = array_join(
        sort_array(collect_list(struct("line_id", "line_text")))["line_text"], "\n"
    )
    records_df = record_lines.agg(
        F.min("line_id").alias("line_id"),
        regexp_replace(record_text, r"\r\z", "").alias("line_text"),
    )
    return records_df.select("line_id", "file_name", "line_text")


def with_file_position(scan_df: DataFrame, output_column: str) -> DataFrame:
    """Prepend a column with each row's 1-based position across the scanned files, in name order.

    Avoids a global sort: each task numbers its rows as it reads them, and each file block is then
    offset by the row count of the preceding blocks. The per-task ids depend on how the scan was
    partitioned, so they are materialized before use.
    """
    block_keys = ["_file", "_block"]
    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
    )
    rows_df = materialize(indexed_df, "file-rows")
    block_sizes_df = materialize(
        rows_df.groupBy(*block_keys).agg(
            count("*").alias("n"), F.min("_serial").alias("first")
        ),
        "blocks",
    )
    ordering = OrderedGroups.fit(block_sizes_df, [], block_keys)
    offsets_df = ordering.running(
        ordering.sliced(block_sizes_df), "position", {"before": "n"}
    )
    joined_df = lookup_join(
        rows_df,
        offsets_df.selectExpr(*block_keys, "before + 1 - first AS _shift"),
        block_keys,
    )
    return joined_df.select(expr("_serial + _shift").alias(output_column), "*").drop(
        *block_keys, "_serial", "_shift"
    )
