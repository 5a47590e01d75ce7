"""Skew detection for groups that are too large for a single task.

A *slice* is the portion of a table that one task should process. Sampling a fixed number of rows
per slice identifies the hot keys that span multiple slices. The sample only affects partitioning,
never the results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

MIN_SLICE_ROWS = "spark.aerolag.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000
TASK_ROWS = "spark.aerolag.taskRows"
DEFAULT_TASK_ROWS = 500_000
SLICES_PER_TASK = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 24


def compute_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of sort tasks, or ``None`` if the input is small enough for Spark's default.

    Spark sizes partitions from a static setting and compressed bytes, which are poor predictors of sort memory.
    """
    required_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def compute_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return a slice count that keeps tasks small and parallelism high, subject to the minimum slice size."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    target_slices = max(
        SLICES_PER_TASK * parallelism, compute_task_count(spark, n_rows) or 0
    )
    max_slices_by_size = n_rows // int(
        spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return max(1, min(target_slices, max_slices_by_size, MAX_SLICES))


def sample_slices(df: DataFrame, value: Column, n_rows: int | None = None) -> list:
    """Collect ``value`` from about ``SAMPLES_PER_SLICE`` random rows per slice, or ``[]`` for a single slice.

    The expected sample size is at most ``SAMPLES_PER_SLICE * MAX_SLICES``, regardless of table size.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_slices = compute_slice_count(df.sparkSession, n_rows)
    if n_slices == 1:
        return []
    fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows)
    return [row[0] for row in df.sample(fraction, seed=0).select(value).collect()]
