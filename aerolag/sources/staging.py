"""Temporary staging tables for writing several outputs from one DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from aerolag.runtime import scratch_path
from aerolag.sources.filesystem import hadoop_path


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Stage ``df`` as Parquet in a new scratch directory that is deleted when the ``with`` block exits.

    Caching stores strings and structs uncompressed, in one block of unbounded size per input task.
    Parquet supports column pruning and is read in splits of bounded size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, jvm_path = hadoop_path(spark, path)
        fs.delete(jvm_path, True)
