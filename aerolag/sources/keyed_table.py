"""Upserts into a plain partitioned Parquet table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, pmod, xxhash64

from aerolag.operators.skew import compute_task_count
from aerolag.runtime import cached, create_local_dataframe
from aerolag.sources import filesystem
from aerolag.sources.output import get_overwrite_writer

PARTITION_COLUMN = "part"
_PUBLISHED_MARKER = "_PUBLISHED"


def partition_by_month(date_column: str) -> str:
    """Return a monthly partition expression, for tables where updates mostly affect recent dates."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


def partition_by_hash(column: str, n_partitions: int) -> str:
    """Return a hash partition expression, for tables where any key may be updated at any time."""
    return f"pmod(hash({column}), {n_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with ``keys`` as its non-null primary key.

    ``partitioning`` is an integer SQL expression that must be stable for a given key. An upsert
    rewrites only the affected partitions. Their new contents are fully staged first, so an
    interrupted upsert is recovered the next time the table is accessed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partitioning: str

    def exists(self) -> bool:
        return filesystem.is_write_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read_partitioned().drop(PARTITION_COLUMN)

    def create(self, df: DataFrame) -> None:
        """Write the table's initial contents."""
        self._writer(self._with_part(df)).option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same keys. This operation is idempotent."""
        if not self.exists():
            self.create(updates_df)
            return
        existing_df = self._read_partitioned()
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        with cached(self._with_part(updates_df)) as incoming_df:
            affected_partitions = [
                row[PARTITION_COLUMN]
                for row in incoming_df.select(PARTITION_COLUMN).distinct().collect()
            ]
            if not affected_partitions:
                return
            unchanged_df = existing_df.filter(
                col(PARTITION_COLUMN).isin(affected_partitions)
            ).join(incoming_df, list(self.keys), "left_anti")
            incoming_df.unionByName(unchanged_df).write.parquet(staging_path)
        self._publish(staging_path)
        # Delete the success marker first, so a partially deleted directory is never treated as complete.
        for cleanup_path in (
            f"{staging_path}/{filesystem.SUCCESS_MARKER}",
            staging_path,
        ):
            fs, jvm_path = filesystem.hadoop_path(self.spark, cleanup_path)
            fs.delete(jvm_path, True)

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}-staging"

    def _read_partitioned(self) -> DataFrame:
        if not self.exists():
            return create_local_dataframe(
                self.spark, [], f"{self.schema}, {PARTITION_COLUMN} int"
            )
        for staging_path in filesystem.glob(self.spark, f"{self._staging}/*"):
            is_published = filesystem.exists(
                self.spark, f"{staging_path}/{_PUBLISHED_MARKER}"
            )
            if (
                filesystem.is_write_complete(self.spark, staging_path)
                and not is_published
            ):
                self._publish(staging_path)
        return self._read(self.path)

    def _publish(self, staging_path: str) -> None:
        self._writer(self._read(staging_path)).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        filesystem.write_text(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}", "")

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PARTITION_COLUMN} int").parquet(
            path
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, expr(self.partitioning))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return get_overwrite_writer(self._dealt(df), self.path).partitionBy(
            PARTITION_COLUMN
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Spread each table partition over tasks in proportion to its size, since each write task sorts its rows."""
        partition_sizes = dict(df.groupBy(PARTITION_COLUMN).count().collect())
        n_tasks = compute_task_count(self.spark, sum(partition_sizes.values()))
        if not n_tasks:
            return df.hint("rebalance", PARTITION_COLUMN)
        rows_per_task = sum(partition_sizes.values()) / n_tasks
        file_counts_sql = ", ".join(
            f"{partition}, {math.ceil(size / rows_per_task)}"
            for partition, size in partition_sizes.items()
        )
        return df.repartition(
            n_tasks,
            PARTITION_COLUMN,
            pmod(
                xxhash64(*self.keys),
                expr(f"map({file_counts_sql})[{PARTITION_COLUMN}]"),
            ),
        )
