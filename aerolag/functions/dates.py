"""Strict date parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, when

from aerolag.functions.sql_text import quoted, text_literal

ISO_FORMAT = "yyyy-MM-dd"
ISO_ONLY = (ISO_FORMAT,)

_DATE_FIELDS = ("yyyy", "MM", "dd")


def strict_date_sql(expr: str, formats: Sequence[str] = ISO_ONLY) -> str:
    """Return the SQL equivalent of ``strict_date`` for the SQL expression ``expr``."""
    return f"coalesce({', '.join(_parse_date_sql(expr, date_format) for date_format in formats)})"


def strict_date(col_name: str, formats: Sequence[str] = ISO_ONLY) -> Column:
    """Parse a string column as a date using the first format that matches exactly, or return null.

    A plain cast would also accept ``2023-03``, surrounding whitespace and a trailing time. Formats are
    Spark datetime patterns, such as ``yyyyMMdd`` or ``M/d/yyyy``.
    """
    return F.expr(strict_date_sql(quoted(col_name), formats))


def matching_date_format(col_name: str, formats: Sequence[str]) -> Column:
    """Return the format that ``strict_date`` uses to parse the value, or null if none matches."""
    return coalesce(
        *(when(isnotnull(strict_date(col_name, [fmt])), fmt) for fmt in formats)
    )


def _parse_date_sql(expr: str, date_format: str) -> str:
    """Build the SQL that parses ``expr`` with a single date format.

    Fixed-width formats are validated with a regex, because Spark's parser is more lenient and raises
    on some nearly valid inputs.
    """
    if sorted(re.findall(r"y+|M+|d+|[^-/. ]", date_format)) != sorted(_DATE_FIELDS):
        return f"try_to_date({expr}, {text_literal(date_format)})"
    pattern = re.sub(
        "[Md]",
        "[0-9]",
        date_format.replace(".", r"\.").replace("yyyy", "(?!0000)[0-9]{4}"),
    )
    is_well_formed = f"octet_length({expr}) = {len(date_format)} AND {expr} RLIKE {text_literal(rf'\A{pattern}\z')}"
    fields = ", ".join(
        f"substr({expr}, {date_format.index(field) + 1}, {len(field)})"
        for field in _DATE_FIELDS
    )
    iso_expr = expr if date_format == ISO_FORMAT else f"concat_ws('-', {fields})"
    return f"if({is_well_formed}, try_cast({iso_expr} AS DATE), NULL)"
