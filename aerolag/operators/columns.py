"""Helpers for selecting and transforming columns by data type."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from aerolag.errors import InputError
from aerolag.functions.sql_text import quoted

ROW_ID = "row_id"


def require_columns(df: DataFrame, names: Sequence[str], source: str) -> None:
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise InputError(
            f"{source} lacks the required column(s): {', '.join(missing_cols)}"
        )


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = (), among_first: int | None = None
) -> list[str]:
    """Return the numeric columns other than the row id, optionally among the first ``among_first`` only."""
    fields = [field for field in df.schema if field.name != ROW_ID][:among_first]
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace existing columns in place and append new ones."""
    aliased_exprs = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | aliased_exprs).values()
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_cols}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Column names may contain special characters."""
    return nan_to_null(df).filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns)
    )
