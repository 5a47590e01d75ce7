"""Numeric column statistics for each cross-validation fit, computed in one pass over all folds."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from aerolag.functions.sql_text import as_number, double_literal, quoted
from aerolag.operators.splitting import FOLD

log = logging.getLogger(__name__)

# Larger magnitudes are logged and excluded from all statistics, so that sums of products cannot overflow.
MAX_ABS_VALUE = 1e30


class ColumnBounds(NamedTuple):
    """A column's mean and clipping bounds: the observed range, extended by its own width on each side."""

    low: float
    mean: float
    high: float


def impute_and_clip_sql(column: str, low: str, mean: str, high: str) -> str:
    """Return SQL that imputes null or NaN with the mean and clips outliers to prevent extreme predictions."""
    imputed = (
        f"nanvl(coalesce(CAST({quoted(column)} AS DOUBLE), double('nan')), {mean})"
    )
    return f"least(greatest({imputed}, {low}), {high})"


@dataclass(frozen=True)
class FoldStatistics:
    """One column's ``n``, ``total``, ``low`` and ``high`` aggregates for each fold that has a valid value."""

    n_folds: int
    folds: Sequence[Row]

    @property
    def counts(self) -> list[int]:
        return [
            sum(row.n for row in self.folds if row[FOLD] == fold)
            for fold in range(self.n_folds)
        ]

    @property
    def limits_by_fit(self) -> list[ColumnBounds]:
        """The bounds for each fit. Fit ``i`` holds out fold ``i``; the last fit uses all folds."""
        return [
            _compute_bounds([row for row in self.folds if row[FOLD] != fit])
            for fit in range(self.n_folds + 1)
        ]

    def limits_before(self, fold: int) -> ColumnBounds:
        """Return the bounds computed from the folds before ``fold``, for time-ordered folds."""
        return _compute_bounds([row for row in self.folds if row[FOLD] < fold])

    @property
    def is_within_all_limits(self) -> bool:
        return all(
            low <= row.low and row.high <= high
            for low, _, high in self.limits_by_fit
            for row in self.folds
        )


def compute_fold_statistics(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> list[FoldStatistics]:
    values_df = df.selectExpr(
        FOLD,
        f"posexplode(array({', '.join(map(as_number, columns))})) AS (slot, value)",
    )
    aggregates = [
        "count(*) AS n",
        "sum(value) AS total",
        "min(value) AS low",
        "max(value) AS high",
    ]
    is_extreme = expr(f"abs(value) > {double_literal(MAX_ABS_VALUE)} AS is_wild")
    stats_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("slot", FOLD, is_extreme)
        .agg(*map(expr, aggregates))
    )
    stats_by_column = [[] for _ in columns]
    extreme_counts = Counter()
    for row in sorted(stats_df.collect()):
        if row.is_wild:
            extreme_counts[columns[row.slot]] += row.n
        else:
            stats_by_column[row.slot].append(row)
    for column, n in extreme_counts.items():
        log.warning(
            "%d values of %s are beyond %g and are left out of its statistics",
            n,
            column,
            MAX_ABS_VALUE,
        )
    return [FoldStatistics(n_folds, fold_stats) for fold_stats in stats_by_column]


def _compute_bounds(fold_stats: Sequence[Row]) -> ColumnBounds:
    if not fold_stats:
        return ColumnBounds(0.0, 0.0, 0.0)
    low = min(row.low for row in fold_stats)
    high = max(row.high for row in fold_stats)
    mean = sum(row.total for row in fold_stats) / sum(row.n for row in fold_stats)
    return ColumnBounds(low - (high - low), mean, high + (high - low))
