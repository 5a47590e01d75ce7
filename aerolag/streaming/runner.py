"""Trigger configuration and sinks for the streaming jobs.

After a restart, Spark replays the last micro-batch with the same batch id. Every write here is idempotent,
so no row is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aerolag.runtime import create_local_dataframe
from aerolag.sources import filesystem
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import store
from aerolag.sources.summary_table import BATCH_ID, SummaryTable
from aerolag.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default a job processes the available data and stops; a rerun resumes from there.

    With an ``interval`` such as ``"1 minute"`` it keeps running instead. ``max_files_per_batch``
    limits the size of a micro-batch, not of the result.
    """

    interval: str | None = None
    max_files_per_batch: int = 1_000

    def follow(self, spark: SparkSession, table: Table, data_dir: str) -> DataFrame:
        return table.stream(spark, table.path_in(data_dir), self.max_files_per_batch)

    def append(self, stream: DataFrame, transform: Transform, path: str) -> DataFrame:
        """Append each transformed micro-batch to a Parquet table, and return the table.

        ``transform`` receives a micro-batch rather than the stream, so its joins can detect and salt hot keys.
        """
        self.for_each_batch(
            stream,
            lambda batch_df, batch_id: append_batch(
                transform(batch_df), path, batch_id
            ),
            path,
        )
        return read_appended_batches(stream, transform, path)

    def upsert(self, aggregated_df: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation, and return the table.

        There is no watermark, so late data is never dropped.
        """
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda updates_df, _: table.upsert(updates_df)
        )
        self._run(writer, table.path)
        return table.read()

    def accumulate(
        self,
        stream: DataFrame,
        summarize: Transform,
        combine: Transform,
        table: KeyedTable,
    ) -> DataFrame:
        """Maintain and return running aggregates in a ``SummaryTable`` backed by ``table``, which also holds the state.

        ``summarize`` aggregates a micro-batch to one row per key, and ``combine`` merges these partial aggregates.
        """
        summary_table = SummaryTable(table, combine)
        self.for_each_batch(
            stream,
            lambda batch_df, batch_id: summary_table.add(summarize(batch_df), batch_id),
            table.path,
        )
        return summary_table.read()

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        path: str,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id, checkpointing to ``<path>-checkpoint``."""
        self._run(stream.writeStream.foreachBatch(process_batch), path)

    def _run(self, writer: DataStreamWriter, path: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}-checkpoint")
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition directory, which a replay overwrites."""
    store(rows, f"{path}/{BATCH_ID}={batch_id}")


def read_appended_batches(
    stream: DataFrame, transform: Transform, path: str
) -> DataFrame:
    """Read the batches at ``path``, or return an empty DataFrame with ``transform``'s output schema if there are none."""
    spark = stream.sparkSession
    if not filesystem.is_write_complete(spark, f"{path}/{BATCH_ID}=0"):
        return transform(create_local_dataframe(spark, [], stream.schema))
    return spark.read.parquet(path).drop(BATCH_ID)
