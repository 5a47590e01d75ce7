"""Incremental aggregates whose amortized update cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aerolag.sources import filesystem
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import store

BATCH_ID = "batch_id"

# Compact deltas once they reach this fraction of the table's row count, which limits write amplification.
COMPACTION_THRESHOLD_RATIO = 0.25
MAX_DELTAS = 500


class SummaryTable:
    """A single-writer, merge-on-read table: a keyed base table plus *deltas* for batches not yet compacted.

    ``merge_fn`` merges summaries into one row per key. The maximum ``batch_id`` in the base table is the
    last compacted batch; deltas up to and including that batch are never read again and may be expired.
    """

    def __init__(self, table: KeyedTable, merge_fn: Callable[[DataFrame], DataFrame]):
        self._table = table
        self._combine = merge_fn
        self._spark = table.spark
        self._folder = f"{table.path.rstrip('/')}-deltas"
        self._measure_table()

    def add(self, summaries_df: DataFrame, batch_id: int) -> None:
        """Add a batch of summaries with one row per key. Replaying the last batch is idempotent."""
        if batch_id <= self._last_batch:
            return
        batch_id_col = lit(batch_id).cast("bigint")
        if self._n_rows:
            store(summaries_df, f"{self._folder}/{batch_id}")
            delta_paths = self._pending()
            deltas_df = self._read(delta_paths)
            if (
                len(delta_paths) < MAX_DELTAS
                and deltas_df.count() < COMPACTION_THRESHOLD_RATIO * self._n_rows
            ):
                return
            summaries_df = self._updated_rows(deltas_df)
        self._table.upsert(summaries_df.withColumn(BATCH_ID, batch_id_col))
        self._measure_table()

    def read(self) -> DataFrame:
        """Return one row per key, merging the base table with any pending deltas."""
        base_df = self._table.read().drop(BATCH_ID)
        if not (delta_paths := self._pending()):
            return base_df
        deltas_df = self._read(delta_paths)
        unchanged_df = base_df.join(deltas_df, list(self._table.keys), "left_anti")
        return unchanged_df.unionByName(self._updated_rows(deltas_df))

    def _updated_rows(self, deltas_df: DataFrame) -> DataFrame:
        matched_df = (
            self._table.read()
            .drop(BATCH_ID)
            .join(deltas_df, list(self._table.keys), "left_semi")
        )
        return self._combine(matched_df.unionByName(deltas_df))

    def _measure_table(self) -> None:
        stats_df = self._table.read().selectExpr(
            "count(*)", f"coalesce(max({BATCH_ID}), -1)"
        )
        self._n_rows, self._last_batch = stats_df.first()

    def _pending(self) -> list[str]:
        marker_paths = filesystem.glob(
            self._spark, f"{self._folder}/*/{filesystem.SUCCESS_MARKER}"
        )
        delta_paths = (marker_path.rpartition("/")[0] for marker_path in marker_paths)
        return [
            path
            for path in delta_paths
            if int(path.rpartition("/")[2]) > self._last_batch
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._table.schema).parquet(*paths).drop(BATCH_ID)
        )
