"""Lineage truncation via Parquet tables in the shared scratch directory, with cleanup to limit disk usage."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aerolag.runtime import scratch_path
from aerolag.sources.filesystem import hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table is kept because a lazy result depends on it."""
    return _write_and_reload(df, scratch_path(df.sparkSession, name))


class ScratchDir:
    """A temporary directory for an operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, name)
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = hadoop_path(self._spark, self._folder)
        fs.delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files are no longer needed and are deleted immediately.

    Dictionary encoding is disabled: columns are mostly hashes and text, so Parquet would build a dictionary
    only to discard it.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
