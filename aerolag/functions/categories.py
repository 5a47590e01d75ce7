"""Stateless encodings for categorical string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.sql_text import quoted, text_literal


def ordinal_code(col_name: str, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the column's value in ``levels``, or null if it is not listed."""
    cases = " ".join(
        f"WHEN {text_literal(level)} THEN {code}" for code, level in enumerate(levels)
    )
    return F.expr(f"CASE {quoted(col_name)} {cases} END")


def non_null_values(expressions: Sequence[str]) -> Column:
    """Return an array of the non-null values of the given SQL expressions.

    Unlike ``array_compact``, this supports whole-stage code generation.
    """
    parts = (f"if({expr} IS NULL, array(), array({expr}))" for expr in expressions)
    return F.expr(f"concat({', '.join(parts)})")


def indicator_names(col_names: Sequence[str]) -> Column:
    """Return a sparse one-hot encoding: an array with ``<column>_<value>`` for each non-null column."""
    return non_null_values(
        [f"concat({text_literal(name + '_')}, {quoted(name)})" for name in col_names]
    )


def decode_indicator(indicators_col: str, col_name: str, max_length: int) -> Column:
    """Decode one column's value from an ``indicator_names`` array, or return null if it has no entry."""
    prefix = text_literal(col_name + "_")
    entries = (f"get({quoted(indicators_col)}, {index})" for index in range(max_length))
    cases = " ".join(
        f"WHEN startswith({entry}, {prefix}) THEN {entry}" for entry in entries
    )
    return F.expr(f"substr(CASE {cases} END, length({prefix}) + 1)")
