"""Writers for job output. A rerun overwrites only output previously written by this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from aerolag.errors import OutputError
from aerolag.sources import filesystem


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as owned by this library, raising ``OutputError`` if it already holds other data.

    The hidden marker file is stored next to the path, so it survives an interrupted write.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.aerolag"
    if filesystem.exists(spark, marker_path):
        return
    if filesystem.exists(spark, path):
        raise OutputError(
            f"{path} exists and was not written by this library; choose another output folder"
        )
    filesystem.write_text(spark, marker_path, "")


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Claim ``path`` and return a writer in overwrite mode."""
    claim_output_path(df.sparkSession, path)
    return df.write.mode("overwrite")


def store(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet with the given writer ``options`` and read it back."""
    get_overwrite_writer(df, path).options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a log or a model configuration."""
    claim_output_path(spark, path)
    filesystem.write_text(spark, path, text)
