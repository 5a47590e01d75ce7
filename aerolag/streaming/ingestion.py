"""Streaming ingestion of flight CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aerolag.plans.ingestion import FLIGHT_FEED
from aerolag.runtime import map_concurrently, scratch_path, repartition_small_input
from aerolag.sources.csv_lines import (
    ACCEPTED,
    REASONS,
    SKIPPED,
    get_accepted_records,
    parse_lines,
    get_rejected_lines,
    nullify_accepted_text,
)
from aerolag.sources.staging import staged
from aerolag.sources.tables import FLIGHT_LINES
from aerolag.streaming.runner import Pace, append_batch, read_appended_batches

_COUNT_EXPRESSIONS = {
    "n_lines": "count(*)",
    "n_skipped": f"count_if(verdict = '{SKIPPED}')",
    "n_rejected": f"count_if(verdict IN {REASONS})",
    "n_accepted": f"count_if(verdict = '{ACCEPTED}')",
}


def parse_flight_batch(lines_df: DataFrame) -> DataFrame:
    return parse_lines(repartition_small_input(lines_df), FLIGHT_FEED.layout)


def _summarize_files(parsed_df: DataFrame) -> DataFrame:
    accepted_date = expr(f"if(verdict = '{ACCEPTED}', record.flightdate, NULL)")
    count_exprs = (expr(f"{sql} AS {name}") for name, sql in _COUNT_EXPRESSIONS.items())
    return parsed_df.groupBy("file_name").agg(
        *count_exprs,
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )


def stream_ingest_flights(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append accepted lines to ``<output>/flights`` and rejected ones to ``<output>/flights_quarantine``.

    Returns the account of each file. A batch is parsed once for all three tables.
    """
    output = output or scratch_path(spark, "stream")
    lines_df = pace.follow(spark, FLIGHT_LINES, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            nullify_accepted_text(parse_flight_batch(batch_df)), "parsed-lines"
        ) as parsed_df:
            tables = {
                "flights": get_accepted_records(parsed_df, FLIGHT_FEED.id_column),
                "flights_quarantine": get_rejected_lines(parsed_df),
                "file_accounts": _summarize_files(parsed_df),
            }
            map_concurrently(
                spark,
                lambda name: append_batch(tables[name], f"{output}/{name}", batch_id),
                tables,
            )

    pace.for_each_batch(lines_df, process_batch, f"{output}/flights")
    file_stats_df = read_appended_batches(
        lines_df,
        lambda batch_df: _summarize_files(parse_flight_batch(batch_df)),
        f"{output}/file_accounts",
    )
    return file_stats_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
