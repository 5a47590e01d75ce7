"""Chart datasets derived from a predictions table. Plotting is left to external tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from aerolag.operators.lookup import lookup_join
from aerolag.operators.ordering import top_n_per_group, with_row_number
from aerolag.plans.flights import TARGET
from aerolag.runtime import materialize

N_CHARTED_PREDICTIONS = 4
_DELAY_COLUMNS = (TARGET, f"predicted_{TARGET}")


def aircraft_series(
    predictions: DataFrame,
    by: Sequence[str] = (),
    n_predictions: int = N_CHARTED_PREDICTIONS,
) -> DataFrame:
    """Return a time series for each aircraft in the first ``n_predictions`` rows of each group, by ``row_id``."""
    series_keys = [*by, "tail_number"]
    selected = top_n_per_group(
        predictions.select(*series_keys, "row_id"),
        by,
        ["row_id"],
        n_predictions,
        "series_no",
    )
    selected = materialize(
        selected.groupBy(*series_keys).agg(F.min("series_no").alias("series_no")),
        "charted-aircraft",
    )
    points = lookup_join(predictions, selected, series_keys, how="inner")
    numbered = with_row_number(
        points, series_keys, ["flightdate", "row_id"], "point_no", ties=_DELAY_COLUMNS
    )
    point_no = col("point_no").cast("int")
    return numbered.select(
        *by,
        "series_no",
        "tail_number",
        point_no,
        "row_id",
        "flightdate",
        *_DELAY_COLUMNS,
    )


def scatter_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count flights per (actual, predicted) delay pair and add ``axis_max``, the upper limit of the identity line."""
    points = materialize(
        predictions.groupBy(*by, *_DELAY_COLUMNS).agg(count("*").alias("n_flights")),
        "scatter",
    )
    axis_limits = points.groupBy(*by).agg(
        F.max(greatest(*_DELAY_COLUMNS)).alias("axis_max")
    )
    if not by:
        return points.withColumn("axis_max", axis_limits.scalar())
    return lookup_join(points, axis_limits, by)
