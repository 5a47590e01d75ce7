"""Inferring the columns of a CSV delivery from all of its lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from aerolag.errors import InputError
from aerolag.functions.sql_text import text_literal
from aerolag.operators.lookup import lookup_join
from aerolag.runtime import materialize
from aerolag.sources.csv_lines import (
    ANY_NUMBER,
    CsvLayout,
    raw_fields,
    unquoted,
    with_fields,
)

_FITS_BIGINT = r"\A-?[0-9]{1,18}\z"
_BOOLEAN_TOKENS = ("true", "false", "True", "False", "TRUE", "FALSE")
_HEADER_FIELDS = f"transform({raw_fields('header')}, raw -> {unquoted('raw')})"
_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}


def infer_columns(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Per field ``position``: its header name, how many values are of each kind, and ``inferred_type``.

    Only the layout's header and width are used, not its types. Missing-value tokens do not make a
    column text, but they make whole numbers doubles. ``n_boolean`` is part of ``n_text``.
    """
    kind = f"""
        CASE WHEN field IS NULL THEN 'missing'
             WHEN field RLIKE {text_literal(_FITS_BIGINT)} THEN 'whole'
             WHEN field RLIKE {text_literal(layout.number_pattern)} THEN 'decimal'
             WHEN field IN {_BOOLEAN_TOKENS} THEN 'boolean'
             ELSE 'text' END"""
    counts = (
        with_fields(lines.filter(f"NOT {layout.is_skipped}"), layout)
        .selectExpr("posexplode(fields) AS (slot, field)")
        .groupBy("slot", expr(f"{kind} AS kind"))
        .agg(count("*").alias("n"))
    )
    header = lines.filter(layout.is_header).agg(
        min_by("line_text", "line_id").alias("header")
    )
    names = header.selectExpr(
        f"posexplode(slice({_HEADER_FIELDS}, 1, {len(layout.record)})) AS (slot, column_name)"
    )
    slots = lines.sparkSession.range(len(layout.record), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS slot"
    )
    facts = counts.unionByName(names, allowMissingColumns=True).unionByName(
        slots, allowMissingColumns=True
    )

    def count_of(*kinds: str):
        return coalesce(F.sum(when(col("kind").isin(*kinds), col("n"))), lit(0)).alias(
            f"n_{kinds[0]}"
        )

    columns = facts.groupBy(expr("slot + 1 AS position")).agg(
        F.max("column_name").alias("column_name"),
        count_of("missing"),
        count_of("whole"),
        count_of("decimal"),
        count_of("text", "boolean"),
        count_of("boolean"),
    )
    inferred_type = """
        CASE WHEN n_text > 0 THEN 'string'
             WHEN n_whole > 0 AND n_decimal = 0 AND n_missing = 0 THEN 'bigint'
             ELSE 'double' END"""
    return columns.withColumn("inferred_type", expr(inferred_type))


def follow_headers(
    lines: DataFrame,
    known: StructType | None = None,
    aliases: Mapping[str, str] | None = None,
) -> tuple[DataFrame, CsvLayout]:
    """The lines, ready for ``parse_lines``, and the layout of files whose columns are not fixed in advance.

    Each file's first line is its header. Files may order their columns differently, but one with
    other columns than the first raises ``InputError``. Names are put in lower case and then renamed
    by ``aliases``. Columns in ``known`` take their type from it; inferring the others costs a pass.
    """
    renamed = "".join(
        f"WHEN {text_literal(old)} THEN {text_literal(new)} "
        for old, new in (aliases or {}).items()
    )
    name = (
        f"CASE lower(name) {renamed}ELSE lower(name) END" if renamed else "lower(name)"
    )
    headers = (
        lines.filter("line_text != ''")
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("line_text", "line_id").alias("header"),
        )
        .selectExpr("*", f"transform({_HEADER_FIELDS}, name -> {name}) AS names")
    )
    headers = materialize(headers, "headers")
    first = headers.orderBy("line_id").first()
    if first is None:
        raise InputError("The CSV input has no header line")
    names = first.names
    if len(set(names)) < len(names):
        raise InputError(f"The CSV header names a column twice: {first.header}")
    expected = f"array({', '.join(map(text_literal, names))})"
    if other := headers.filter(f"sort_array(names) != sort_array({expected})").first():
        raise InputError(
            f"{other.file_name} has other columns than {first.file_name}: {other.header}"
        )
    places = f"if(names = {expected}, NULL, transform({expected}, name -> int(array_position(names, name)) - 1))"
    lines = lookup_join(
        lines,
        headers.selectExpr("file_name", "header", f"{places} AS field_places"),
        ["file_name"],
    )

    def layout(types: Mapping[str, DataType]) -> CsvLayout:
        record = StructType(
            [StructField(name, types.get(name, StringType())) for name in names]
        )
        return CsvLayout(None, record, ANY_NUMBER)

    types = {field.name: field.dataType for field in known or ()}
    if not types.keys() >= set(names):
        for column in infer_columns(lines, layout({})).collect():
            only_booleans = (
                0
                < column.n_boolean
                == column.n_text + column.n_whole + column.n_decimal
            )
            inferred = BooleanType() if only_booleans else _TYPES[column.inferred_type]
            types.setdefault(names[column.position - 1], inferred)
    return lines, layout(types)
