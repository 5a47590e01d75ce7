"""Smoothed target encoding for high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from aerolag.functions.sql_text import double_array, quoted
from aerolag.operators.lookup import fits_broadcast, lookup_join
from aerolag.operators.splitting import FOLD
from aerolag.runtime import run_concurrently, materialize


def encode_out_of_fold(
    df: DataFrame, column: str, label: str, n_folds: int, smoothing: float
) -> DataFrame:
    """Add ``n_seen`` and ``encoded`` columns, both computed from out-of-fold rows.

    ``encoded`` is ``(sum of labels + smoothing * prior) / (n_seen + smoothing)``, where the prior
    is the out-of-fold mean label. Null and unseen categories fall back to the prior.
    """
    # Pre-aggregate to avoid skew: each window partition has at most one row per fold, even for hot keys.
    category_window = Window.partitionBy(quoted(column))
    per_fold = df.groupBy(quoted(column), FOLD).agg(
        count("*").alias("n"), F.sum(quoted(label)).alias("total")
    )
    out_of_fold_columns = {
        "n_seen": F.sum("n").over(category_window) - col("n"),
        "_seen_total": F.sum("total").over(category_window) - col("total"),
    }
    label_stats = materialize(
        per_fold.withColumns(out_of_fold_columns), "label-statistics"
    )
    lookup_df = label_stats.filter(isnotnull(quoted(column))).drop("n", "total")
    fold_totals, can_broadcast = run_concurrently(
        df.sparkSession,
        label_stats.groupBy(FOLD).sum("n", "total").collect,
        lambda: fits_broadcast(lookup_df),
    )

    def compute_prior(excluded_fold: int) -> float | None:
        other_folds = [
            (n, total) for fold, n, total in fold_totals if fold != excluded_fold
        ]
        return (
            sum(total for _, total in other_folds) / sum(n for n, _ in other_folds)
            if other_folds
            else None
        )

    prior = expr(f"{double_array(map(compute_prior, range(n_folds)))}[{FOLD}]")
    n_seen = coalesce("n_seen", lit(0))
    encoded = (coalesce("_seen_total", lit(0.0)) + smoothing * prior) / (
        n_seen + smoothing
    )
    joined = lookup_join(df, lookup_df, [column, FOLD], small=can_broadcast)
    return joined.withColumns({"n_seen": n_seen, "encoded": encoded}).drop(
        "_seen_total"
    )
