"""Read CSV files with differing schemas into long format, with one row (a *cell*) per field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from aerolag.functions.sql_text import quoted, text_literal
from aerolag.operators.lookup import lookup_join
from aerolag.runtime import materialize
from aerolag.sources.csv_lines import (
    ACCEPTED,
    NUMBER_PATTERN,
    BAD_SHAPE,
    MISSING_TOKENS,
    raw_fields_sql,
    unquote_sql,
)

BAD_HEADER = "header"


def validate_by_header(lines: DataFrame) -> DataFrame:
    """Validate each line against its file's header, dropping header lines and empty lines.

    Adds the validation status (``verdict``), the file's column ``names`` and the parsed ``fields``.
    A file's first non-empty line is its header. If the header is malformed or has duplicate column
    names, all of the file's lines are rejected.
    """
    lines = lines.filter("line_text != ''")
    headers = _with_fields(
        lines.groupBy("file_name").agg(
            min_by("line_text", "line_id").alias("line_text")
        )
    )
    names_expr = "if(fields = array_distinct(fields), fields, NULL) AS names"
    headers = materialize(
        headers.selectExpr("file_name", "line_text AS header", names_expr), "headers"
    )
    status_expr = f"""
        CASE WHEN names IS NULL THEN '{BAD_HEADER}'
             WHEN array_size(fields) = array_size(names) THEN '{ACCEPTED}'
             ELSE '{BAD_SHAPE}' END"""
    missing_to_null_expr = f"transform(fields, field -> if(field IN ({', '.join(map(text_literal, MISSING_TOKENS))}), NULL, field))"
    records = _with_fields(
        lookup_join(lines, headers, ["file_name"]).filter("line_text != header")
    )
    validated_df = records.selectExpr(
        *lines.columns,
        f"{status_expr} AS verdict",
        "names",
        f"{missing_to_null_expr} AS fields",
    )
    return materialize(validated_df, "judged-lines")


class CsvCells:
    """The lines accepted by ``validate_by_header``, with inferred column types.

    A column is numeric if all of its values are finite numbers or null.
    """

    def __init__(self, validated_df: DataFrame):
        self._records = validated_df.filter(col("verdict") == ACCEPTED)
        self._cells = self._records.selectExpr(
            "line_id", "names", "posexplode(fields) AS (place, field)"
        ).selectExpr("line_id", "place", "names[place] AS column_name", "field")
        is_number = f"field RLIKE {text_literal(NUMBER_PATTERN)} AND abs(try_cast(field AS DOUBLE)) < double('inf')"
        agg_exprs = expr(f"every(field IS NULL OR {is_number}) AS is_numeric"), F.min(
            "place"
        ).alias("first_place")
        self._columns = materialize(
            self._cells.groupBy("column_name").agg(*agg_exprs), "columns"
        )

    def listed(self) -> DataFrame:
        """Return the data in long format: one row per field, with its ``number_value`` or ``text_value``."""
        return lookup_join(self._cells, self._columns, ["column_name"]).selectExpr(
            "line_id",
            "column_name",
            "is_numeric",
            "if(is_numeric, try_cast(field AS DOUBLE), NULL) AS number_value",
            "if(is_numeric, NULL, field) AS text_value",
        )

    def table(self) -> DataFrame:
        """Return the data in wide format: one typed column per header name, null where a file lacks that column.

        Case-insensitive name collisions are resolved by appending ``_``.
        """
        used_names, select_exprs = {"", "line_id"}, []
        for column in self._columns.orderBy("first_place", "column_name").collect():
            name = column.column_name
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            field_expr = f"get(fields, int(array_position(names, {text_literal(column.column_name)})) - 1)"
            select_exprs.append(
                f"CAST({field_expr} AS {'DOUBLE' if column.is_numeric else 'STRING'}) AS {quoted(name)}"
            )
        return self._records.selectExpr("line_id", *select_exprs)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into an array of unquoted ``fields``, or null if its quoting is malformed."""
    is_fully_parsed = "size(_raw) > 0 AND octet_length(concat_ws(',', _raw)) = octet_length(line_text)"
    fields_expr = f"if({is_fully_parsed}, transform(_raw, raw -> {unquote_sql('raw')}), NULL) AS fields"
    return (
        lines.selectExpr("*", f"{raw_fields_sql('line_text')} AS _raw")
        .selectExpr("*", fields_expr)
        .drop("_raw")
    )
