"""Input table definitions, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from aerolag.errors import InputError
from aerolag.functions.sql_text import quoted
from aerolag.operators.columns import require_columns, with_expressions
from aerolag.sources import filesystem, schemas


def require_input_exists(spark: SparkSession, path: str, name: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"The {name} input does not exist: {path}")


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``. ``required`` defaults to all columns in the schema."""

    name: str
    schema: StructType
    required: Sequence[str] | None = None

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table and cast columns to their declared types. Undeclared columns pass through.

        The stored schema is validated rather than overridden, because Spark would silently fill a
        declared but missing column with nulls.
        """
        require_input_exists(spark, path, self.name)
        return self._conformed(spark.read.parquet(path), path)

    def stream(
        self, spark: SparkSession, path: str, max_files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        require_input_exists(spark, path, self.name)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        # The file source requires a directory or a glob, so use a glob to support single files too.
        parent, separator, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def _conformed(self, df: DataFrame, path: str) -> DataFrame:
        require_columns(
            df, self.required or self.schema.names, f"The {self.name} input {path}"
        )
        actual_types = {field.name: field.dataType for field in df.schema}
        casts = {
            field.name: _build_cast_sql(field, actual_types[field.name])
            for field in self.schema
            if actual_types.get(field.name, field.dataType) != field.dataType
        }
        return with_expressions(df, casts) if casts else df


def _build_cast_sql(target_field: StructField, source_type: DataType) -> str:
    """Return SQL that casts a column to its declared type. These tables only hold dates, so timestamps are truncated."""
    column_sql = quoted(target_field.name)
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        column_sql = f"CAST({column_sql} AS DATE)"
    return f"CAST({column_sql} AS {target_field.dataType.simpleString()})"


FLIGHTS = Table(
    "flights",
    schemas.FLIGHTS,
    required=(
        "row_id",
        "flightdate",
        "airline",
        "tail_number",
        "dep_airport",
        "deptime_label",
        "arr_airport",
        "arr_delay",
        "delay_lastaircraft",
    ),
)
WEATHER = Table(
    "weather", schemas.WEATHER, required=("obs_date", "airport_id", "tmin", "tmax")
)
FLIGHT_LINES = Table("flight_lines", schemas.LINES)
WEATHER_LINES = Table("weather_lines", schemas.LINES)
MODEL_SCORES = Table("model_scores", schemas.MODEL_SCORES)
