"""Quoting and escaping helpers for building SQL expressions.

Projections over dozens of columns are written as SQL strings, because Spark parses one string much
faster than Python can build the same expression through individual Column API calls.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ]*")


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded if it has special characters so parser settings cannot affect it."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float | None) -> str:
    """Return a full-precision SQL double literal, or a typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isfinite(value):
        return f"({float(value)!r}D)"
    return f"CAST('{value}' AS DOUBLE)"


def double_array(values: Iterable[float | None]) -> str:
    return f"array({', '.join(map(double_literal, values))})"


def as_number(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"
