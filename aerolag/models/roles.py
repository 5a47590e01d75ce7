"""Infer each column's feature role: numeric, date, categorical or tag array."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from aerolag.functions.dates import strict_date_sql
from aerolag.functions.sql_text import quoted


@dataclass(frozen=True)
class ColumnRoles:
    """A model's input columns, grouped by role. ``tags`` maps each string array column to its maximum length."""

    numbers: Sequence[str]
    dates: Sequence[str]
    categories: Sequence[str]
    tags: Mapping[str, int]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.dates, *self.categories, *self.tags]

    def of(self, column: str) -> str:
        """Return the name of a column's role, or ``unused``."""
        columns_by_role = {
            "number": self.numbers,
            "date": self.dates,
            "category": self.categories,
            "tags": self.tags,
        }
        return next(
            (role for role, columns in columns_by_role.items() if column in columns),
            "unused",
        )


def numeric_feature_columns(df: DataFrame, ignore: Collection[str]) -> list[str]:
    """Return the numeric and boolean columns in the schema, excluding those in ``ignore``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (NumericType, BooleanType)) and f.name not in ignore
    ]


def infer_roles(df: DataFrame, ignore: Collection[str]) -> ColumnRoles:
    """Infer each column's role from its data type and, for strings, from one pass over its values.

    A string column is a date if most of its values are valid dates, and categorical otherwise. String
    columns that are constant or duplicate a date column carry no information and get no role.
    """
    fields = [field for field in df.schema if field.name not in ignore]

    def columns_of_type(*data_types: type) -> list[str]:
        return [
            field.name for field in fields if isinstance(field.dataType, data_types)
        ]

    date_cols = columns_of_type(DateType, TimestampType, TimestampNTZType)
    string_cols = columns_of_type(StringType)
    array_cols = [
        name
        for name in columns_of_type(ArrayType)
        if isinstance(df.schema[name].dataType.elementType, StringType)
    ]
    profile_exprs = {name: _text_role_sql(name, date_cols) for name in string_cols}
    profile_exprs |= {
        name: f"coalesce(max(array_size({quoted(name)})), 0)" for name in array_cols
    }
    profile = (
        dict(zip(profile_exprs, df.selectExpr(*profile_exprs.values()).first()))
        if profile_exprs
        else {}
    )
    return ColumnRoles(
        numbers=numeric_feature_columns(df, ignore),
        dates=date_cols + [name for name in string_cols if profile[name] == "date"],
        categories=[name for name in string_cols if profile[name] == "category"],
        tags={name: profile[name] for name in array_cols if profile[name]},
    )


def _text_role_sql(name: str, date_cols: Sequence[str]) -> str:
    column = quoted(name)
    parsed_date = strict_date_sql(quoted(name))
    duplicates_date_col = (
        " OR ".join(
            f"every({parsed_date} = {quoted(date_col)})" for date_col in date_cols
        )
        or "false"
    )
    return f"""
        CASE WHEN min(xxhash64({column})) <=> max(xxhash64({column})) THEN NULL
             WHEN 2 * count({parsed_date}) <= count({column}) THEN 'category'
             WHEN {duplicates_date_col} THEN NULL
             ELSE 'date' END"""
