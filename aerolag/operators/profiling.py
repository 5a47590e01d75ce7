"""Column summary statistics, computed in a single table scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr

from aerolag.functions.sql_text import as_number, double_array, quoted, text_literal
from aerolag.operators.columns import nan_to_null
from aerolag.operators.lookup import get_broadcast_threshold
from aerolag.operators.ordering import OrderedGroups
from aerolag.runtime import cached, create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
RANK_ACCURACY = 2_000
DISTINCT_SKETCH_BITS = 14
PROFILE_SCHEMA = (
    "column_name string, n bigint, mean double, std double, "
    "min_value double, q25 double, q50 double, q75 double, max_value double"
)

# With the default broadcast threshold, histograms of up to 65,536 bins are collected to the driver.
_BYTES_PER_HISTOGRAM_BIN = 1024


@dataclass(frozen=True)
class Summary:
    """Exact statistics for one numeric column. Null and NaN count as missing."""

    n: int
    n_missing: int
    quantiles: tuple[float | None, ...]
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None


def summarize(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Summary]:
    """Compute exact column summaries, with linearly interpolated quantiles at ``probabilities``.

    Spark's ``percentile`` collects all distinct values of a column in one task, regardless of
    cardinality. This function aggregates to a histogram instead, which also avoids skew from frequent
    values. Small histograms (e.g. minutes or temperatures) are collected to the driver; for large
    ones, ranks are resolved with a distributed cumulative sum.
    """
    if not columns:
        return {}
    values = df.selectExpr(
        f"posexplode(array({', '.join(map(as_number, columns))})) AS (slot, value)"
    )
    max_bins = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_HISTOGRAM_BIN
    with cached(
        values.groupBy("slot", "value").agg(count("*").alias("n"))
    ) as histogram:
        bins = histogram.limit(max_bins + 1).toArrow()
        if len(bins) <= max_bins:
            summaries = [
                _summary_from_histogram(
                    bins.filter(pc.field("slot") == slot), probabilities
                )
                for slot in range(len(columns))
            ]
        else:
            totals = _collect_column_totals(histogram)
            dispersion = _collect_dispersion_stats(histogram, totals, probabilities)
            summaries = [
                _summary_from_aggregates(
                    total, dispersion.get(total.slot), probabilities
                )
                for total in totals
            ]
    return dict(zip(columns, summaries, strict=True))


def _summary_from_histogram(bins: pa.Table, probabilities: Sequence[float]) -> Summary:
    non_null = bins.drop_null().sort_by("value")
    values = non_null["value"].to_numpy()
    counts = non_null["n"].to_numpy()
    n = int(counts.sum())
    n_rows = int(bins["n"].to_numpy().sum())
    if not n:
        return Summary(0, n_rows, (None,) * len(probabilities))
    ranks = [(math.floor(p * (n - 1)), math.ceil(p * (n - 1))) for p in probabilities]
    bounds = values[counts.cumsum().searchsorted(ranks, side="right")].tolist()
    mean = float(values @ counts) / n
    std = _sample_stddev(float((values - mean) ** 2 @ counts), n)
    return Summary(
        n,
        n_rows - n,
        _interpolate_quantiles(bounds, probabilities, n),
        mean,
        std,
        float(values[0]),
        float(values[-1]),
    )


def _collect_column_totals(histogram: DataFrame) -> list[Row]:
    """Collect one row of counts, mean, min and max per column, in column order."""
    aggregates = [
        "coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS n",
        "sum(n) AS n_rows",
        "count(value) AS n_distinct",
        "sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL) AS mean",
        "min(value) AS low",
        "max(value) AS high",
    ]
    return sorted(histogram.groupBy("slot").agg(*map(expr, aggregates)).collect())


def _collect_dispersion_stats(
    histogram: DataFrame, totals: Sequence[Row], probabilities: Sequence[float]
) -> dict[int, Row]:
    """Collect each column's sum of squared deviations and the two values bounding each quantile."""
    non_null = histogram.filter("value IS NOT NULL")
    groups = OrderedGroups.fit(
        non_null, ["slot"], ["value"], n_rows=sum(t.n_distinct for t in totals)
    )
    ranked = groups.running(
        groups.sliced(non_null), "distinct_position", {"n_below": "n"}
    )

    def value_at_rank_sql(probability: float, round_fn) -> str:
        ranks = ", ".join(
            f"{round_fn(probability * (total.n - 1))}L" for total in totals
        )
        return f"max(value) FILTER (WHERE n_below <= array({ranks})[slot])"

    bounds = ", ".join(
        f"array({value_at_rank_sql(p, math.floor)}, {value_at_rank_sql(p, math.ceil)})"
        for p in probabilities
    )
    means = double_array(total.mean for total in totals)
    aggregates = [
        f"array({bounds}) AS brackets",
        f"sum(n * pow(value - {means}[slot], 2)) AS squares",
    ]
    return {
        row.slot: row
        for row in ranked.groupBy("slot").agg(*map(expr, aggregates)).collect()
    }


def _summary_from_aggregates(
    total: Row, dispersion: Row | None, probabilities: Sequence[float]
) -> Summary:
    if dispersion is None:
        return Summary(0, total.n_rows, (None,) * len(probabilities))
    quantiles = _interpolate_quantiles(dispersion.brackets, probabilities, total.n)
    std = _sample_stddev(dispersion.squares, total.n)
    return Summary(
        total.n,
        total.n_rows - total.n,
        quantiles,
        total.mean,
        std,
        total.low,
        total.high,
    )


def _interpolate_quantiles(
    bounds: Sequence[Sequence[float]], probabilities: Sequence[float], n: int
) -> tuple[float, ...]:
    return tuple(
        lower if lower == upper else lower + (upper - lower) * (p * (n - 1) % 1)
        for p, (lower, upper) in zip(probabilities, bounds)
    )


def _sample_stddev(sum_of_squares: float, n: int) -> float | None:
    return math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with count, mean, sample standard deviation, min, max and exact quartiles."""
    summaries = summarize(df, columns, QUARTILES)
    rows = [
        (name, s.n, s.mean, s.std, s.low, *s.quantiles, s.high)
        for name, s in summaries.items()
    ]
    return create_local_dataframe(df.sparkSession, rows, PROFILE_SCHEMA)


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``exact_profile`` with fixed-size sketches. Quartile rank error is at most ``1 / RANK_ACCURACY``."""

    def build_agg_sql(name: str) -> str:
        value = as_number(name)
        quartiles = (
            f"percentile_approx({value}, {double_array(QUARTILES)}, {RANK_ACCURACY})"
        )
        return (
            f"count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min_value, "
            f"{quartiles}[0] AS q25, {quartiles}[1] AS q50, {quartiles}[2] AS q75, max({value}) AS max_value"
        )

    return _aggregate_per_column(df, {name: build_agg_sql(name) for name in columns})


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count (about 1% error)."""

    def build_agg_sql(name: str) -> str:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS}))"
        )
        return f"count({quoted(name)}) AS n_values, {estimate} AS approx_distinct"

    return _aggregate_per_column(df, {name: build_agg_sql(name) for name in columns})


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, count the rows where it is missing and where it is the only one of ``columns`` missing."""
    null_count_sql = " + ".join(
        f"CAST({quoted(name)} IS NULL AS INT)" for name in columns
    )
    aggregates = {
        name: f"count(*) AS n_rows, count(*) - count({quoted(name)}) AS n_missing, "
        f"count_if({quoted(name)} IS NULL AND _gaps = 1) AS n_only_missing"
        for name in columns
    }
    return _aggregate_per_column(
        nan_to_null(df).withColumn("_gaps", expr(null_count_sql)), aggregates
    )


def _aggregate_per_column(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """Compute all aggregates in one pass and unpivot the result to one row per column."""
    structs = (
        f"struct({text_literal(name)} AS column_name, {sql})"
        for name, sql in aggregates.items()
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS columns").selectExpr(
        "inline(columns)"
    )
