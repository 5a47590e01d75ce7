"""A static table bucketed by id, so that rows can be looked up without a full scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from aerolag.operators.columns import ROW_ID
from aerolag.sources import filesystem
from aerolag.sources.output import get_overwrite_writer

ROWS_PER_BUCKET = 4_000_000

# Ids in the same batch tend to be close together, so this many consecutive ids share a bucket.
IDS_PER_BLOCK = 65_536

_BUCKET = "bucket"


@dataclass(frozen=True)
class IdBuckets:
    """A table partitioned by bucket. Blocks of ids are hashed to keep buckets balanced for any id distribution."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def open(cls, table: DataFrame, path: str) -> IdBuckets:
        """Load the buckets at ``path``, writing them from ``table`` on first use. ``row_id`` must be unique."""
        spark = table.sparkSession
        if not filesystem.is_write_complete(spark, path):
            bucketed_df = table.withColumn(
                _BUCKET, _bucket_id(_bucket_count(table))
            ).hint("rebalance", _BUCKET)
            get_overwrite_writer(
                bucketed_df.sortWithinPartitions(_BUCKET, ROW_ID), path
            ).partitionBy(_BUCKET).parquet(path)
        rows = spark.read.schema(f"{table.schema.toDDL()}, {_BUCKET} bigint").parquet(
            path
        )
        return cls(rows, _bucket_count(rows))

    def around(self, ids: DataFrame) -> DataFrame:
        """Return candidate rows for ``ids``, pruned to their buckets and their overall ``row_id`` range."""
        bucket_ranges = (
            ids.groupBy(_bucket_id(self.n_buckets))
            .agg(F.min(ROW_ID), F.max(ROW_ID))
            .dropna()
            .collect()
        )
        buckets, min_ids, max_ids = (
            zip(*bucket_ranges) if bucket_ranges else ((), (0,), (0,))
        )
        is_candidate = col(_BUCKET).isin(*buckets) & col(ROW_ID).between(
            min(min_ids), max(max_ids)
        )
        return self.rows.filter(is_candidate).drop(_BUCKET)


def _bucket_count(rows: DataFrame) -> int:
    return max(1, math.ceil(rows.count() / ROWS_PER_BUCKET))


def _bucket_id(n_buckets: int) -> Column:
    return expr(f"pmod(xxhash64({ROW_ID} DIV {IDS_PER_BLOCK}), {n_buckets})")
