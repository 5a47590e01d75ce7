"""Numeric helpers that preserve missing values.

Spark's ``greatest`` skips nulls and its comparisons order NaN above every number, so naive
clipping would replace a missing value with one of the bounds.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expm1,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    rint,
    when,
)

MAX_DOUBLE = sys.float_info.max


def is_missing(value: Column) -> Column:
    """Return true for null and NaN."""
    return isnull(value) | isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) <= MAX_DOUBLE, value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``. Return null for null and NaN."""
    clipped = least(greatest(value, lit(float(lower))), lit(float(upper)))
    return when(~is_missing(value), clipped)


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Return null for null and NaN."""
    return clip(value, 0, float("inf"))


def make_finite(value: Column) -> Column:
    """Replace null and NaN with 0, and infinities with the largest finite double of the same sign."""
    return coalesce(clip(value, -MAX_DOUBLE, MAX_DOUBLE), lit(0.0))


def inverse_log1p(value: Column) -> Column:
    """Invert ``ln(1 + x)``, capping the result at the largest double to avoid overflow."""
    return clip(expm1(value), -1, MAX_DOUBLE)


def round_half_even(value: Column, digits: int = 1) -> Column:
    """Round as NumPy does: scale as a double, round half to even, then scale back."""
    scale = 10.0**digits
    return rint(value * scale) / scale
