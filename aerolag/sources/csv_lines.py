"""Validation and parsing of raw CSV lines into typed records.

Spark's CSV reader repairs malformed quoting, accepts numbers such as ``1e3`` or ``12d``, and supports
only one null token. Ingestion needs a validation result for every line, so lines are checked with
regular expressions instead. All transformations are row-wise and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from aerolag.functions.dates import ISO_ONLY, strict_date_sql
from aerolag.functions.sql_text import quoted, text_literal

ACCEPTED = "accepted"
SKIPPED = "skipped"
BAD_SHAPE, BAD_NUMBER, BAD_DATE = REASONS = ("shape", "number", "date")

# Tokens that data providers use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
NUMBER_PATTERN = r"\A *+[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)? *+\z"

# Matches one RFC 4180 field and its trailing comma. \G anchors it to the end of the previous field,
# and the possessive quantifiers prevent backtracking on very long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


@dataclass(frozen=True)
class CsvLayout:
    """The header prefix, record schema, and double and date formats of a CSV source.

    If ``header_start`` is None, each line must carry its file's ``header`` and a ``field_places``
    column with the index of each record field in that file.
    """

    header_start: str | None
    record: StructType
    number_pattern: str = DECIMAL_PATTERN
    date_formats: Sequence[str] = ISO_ONLY

    @property
    def is_header(self) -> str:
        if self.header_start is None:
            return "line_text = header"
        return f"startswith(line_text, {text_literal(self.header_start)})"

    @property
    def is_skipped(self) -> str:
        return f"(line_text IS NULL OR line_text = '' OR {self.is_header})"


def raw_fields_sql(line_sql: str) -> str:
    """Return SQL that splits a line into fields, keeping their quotes and stopping at the first malformed one."""
    return f"regexp_extract_all(concat({line_sql}, ','), {text_literal(_FIELD_PATTERN)}, 1)"


def unquote_sql(field_sql: str) -> str:
    """Return SQL that strips a raw field's enclosing quotes and unescapes doubled quotes."""
    inner_sql = f"substr({field_sql}, 2, length({field_sql}) - 2)"
    return f"""if(startswith({field_sql}, '"'), replace({inner_sql}, '""', '"'), {field_sql})"""


def with_fields(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``fields``, an array of strings with nulls for missing values. The array is null for malformed lines."""
    null_tokens = ", ".join(
        text_literal(variant)
        for token in MISSING_TOKENS
        for variant in (token, f'"{token}"')
    )
    is_fully_parsed = "octet_length(concat_ws(',', _raw)) = octet_length(line_text)"
    ordered_sql = (
        "_raw"
        if layout.header_start
        else "coalesce(transform(field_places, place -> _raw[place]), _raw)"
    )
    values_sql = f"transform({ordered_sql}, field -> if(field IN ({null_tokens}), NULL, {unquote_sql('field')}))"
    fields_sql = f"if(size(_raw) = {len(layout.record)} AND {is_fully_parsed}, {values_sql}, NULL)"
    return _with_pushdown_barrier(
        lines_df.selectExpr("*", f"{raw_fields_sql('line_text')} AS _raw"),
        fields_sql,
        "fields",
    ).drop("_raw")


def _with_pushdown_barrier(
    df: DataFrame, expression: str, column_name: str
) -> DataFrame:
    """Append an expensive column so that it is evaluated only once per row.

    Predicate pushdown through a projection duplicates the expression for every reference to it.
    An explode blocks the pushdown, even on a single-element array.
    """
    return df.selectExpr("*", f"{expression} AS {column_name}").withColumn(
        column_name, expr(f"explode(array({column_name}))")
    )


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the typed ``record`` and a ``verdict``: accepted, skipped, or the first failed check in ``REASONS``."""
    typed_fields_sql = ", ".join(
        f"{_cast_field_sql(f'get(fields, {index})', field, layout)} AS {quoted(field.name)}"
        for index, field in enumerate(layout.record)
    )

    def any_cast_failed_sql(type_class: type) -> str:
        checks = [
            f"(get(fields, {index}) IS NOT NULL AND record.{quoted(field.name)} IS NULL)"
            for index, field in enumerate(layout.record)
            if isinstance(field.dataType, type_class)
        ]
        return " OR ".join(checks) or "false"

    verdict_sql = f"""
        CASE WHEN {layout.is_skipped} THEN '{SKIPPED}'
             WHEN fields IS NULL THEN '{BAD_SHAPE}'
             WHEN {any_cast_failed_sql(NumericType)} THEN '{BAD_NUMBER}'
             WHEN {any_cast_failed_sql(DateType)} THEN '{BAD_DATE}'
             ELSE '{ACCEPTED}' END"""
    records_df = _with_pushdown_barrier(
        with_fields(lines_df, layout), f"struct({typed_fields_sql})", "record"
    )
    passthrough_columns = lines_df.drop("header", "field_places").columns
    return records_df.selectExpr(
        *map(quoted, passthrough_columns), f"{verdict_sql} AS verdict", "record"
    )


def _cast_field_sql(text_sql: str, field: StructField, layout: CsvLayout) -> str:
    """Return SQL that casts a string to the field's type, yielding null for invalid values."""
    data_type = field.dataType
    if isinstance(data_type, DateType):
        return strict_date_sql(text_sql, layout.date_formats)
    if isinstance(data_type, BooleanType):
        return f"try_cast({text_sql} AS BOOLEAN)"
    if isinstance(data_type, IntegralType):
        return f"if({text_sql} RLIKE {text_literal(INTEGER_PATTERN)}, try_cast({text_sql} AS {data_type.simpleString()}), NULL)"
    if isinstance(data_type, DoubleType):
        double_sql = f"try_cast({text_sql} AS DOUBLE)"
        is_finite = f"abs({double_sql}) < double('inf')"
        return f"if({text_sql} RLIKE {text_literal(layout.number_pattern)} AND {is_finite}, {double_sql}, NULL)"
    return text_sql


def get_accepted_records(parsed_df: DataFrame, id_column: str = "line_id") -> DataFrame:
    """Return the accepted records, prepending the line id as ``id_column`` unless they already have that column."""
    id_exprs = (
        []
        if id_column in parsed_df.schema["record"].dataType.names
        else [f"line_id AS {quoted(id_column)}"]
    )
    return parsed_df.filter(col("verdict") == ACCEPTED).selectExpr(
        *id_exprs, "record.*"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and the rejection ``reason``."""
    rejected_df = parsed_df.filter(~col("verdict").isin(ACCEPTED, SKIPPED))
    return rejected_df.selectExpr(
        "line_id", "file_name", "verdict AS reason", "line_text"
    )


def nullify_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, as it is larger than the parsed record and no longer needed."""
    return parsed_df.withColumn(
        "line_text", when(col("verdict") != ACCEPTED, col("line_text"))
    )
