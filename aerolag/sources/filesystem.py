"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether the path exists or the glob pattern has any matches."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or any(
        exists(spark, f"{path}/{pattern}") for pattern in ("*.parquet", "*=*/*.parquet")
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
