"""Regression metrics as aggregate expressions, so any number of them can be computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from aerolag.functions.numbers import finite_or_null

LABEL = "label"
PREDICTION = "prediction"

_MSE = f"avg(({LABEL} - {PREDICTION}) * ({LABEL} - {PREDICTION}))"
_METRICS = {
    "n_used": f"count({LABEL})",
    "n_skipped": f"count(*) - count({LABEL})",
    "mean_label": f"avg({LABEL})",
    "label_variance": f"var_pop({LABEL})",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({LABEL} - {PREDICTION}))",
    # Constant labels have zero variance, so a perfect fit scores 1 and any other fit scores 0.
    "r2": f"if(min({LABEL}) = max({LABEL}), CAST({_MSE} = 0 AS DOUBLE), 1 - try_divide({_MSE}, var_pop({LABEL})))",
    # Predictions are floored at 0. Log error is undefined for negative labels, so the metric is then null.
    "rmsle": f"if(min({LABEL}) < 0, NULL, sqrt(avg(pow(log1p({LABEL}) - log1p(greatest({PREDICTION}, 0)), 2))))",
}


def nullify_invalid_pairs(scored_df: DataFrame) -> DataFrame:
    """Set ``label`` and ``prediction`` to null unless both are finite, so that aggregates skip the row."""
    is_valid = isnotnull(finite_or_null(col(LABEL))) & isnotnull(
        finite_or_null(col(PREDICTION))
    )
    return scored_df.withColumns(
        {name: when(is_valid, col(name)) for name in (LABEL, PREDICTION)}
    )


def metric(name: str) -> Column:
    """Return the named metric's aggregate expression. Apply ``nullify_invalid_pairs`` to the input first."""
    return expr(f"{_METRICS[name]} AS {name}")


def compute_error_metrics(
    scored_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named metrics of ``prediction`` against ``label`` per group; null if it has no valid rows."""
    return nullify_invalid_pairs(scored_df).groupBy(*by).agg(*map(metric, metrics))
