"""Pearson correlations between columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from aerolag.functions.sql_text import as_number, quoted, text_literal


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column pair, with ``col_a``, ``col_b``, ``n_pairs`` and ``corr``.

    ``corr`` is null if either column is constant, where Spark's built-in ``corr`` would raise an error.
    """
    group_cols = list(map(quoted, by))
    pair_structs = ", ".join(
        f"struct({as_number(a)} AS a, {as_number(b)} AS b)" for a, b in pairs
    )
    values_df = df.selectExpr(
        *group_cols, f"posexplode(array({pair_structs})) AS (slot, pair)"
    ).selectExpr(
        *group_cols,
        "slot",
        "if(pair.b IS NULL, NULL, pair.a) AS a",
        "if(pair.a IS NULL, NULL, pair.b) AS b",
    )
    # Detect constant columns with min and max, since rounding error can make their variance nonzero.
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    corr_df = values_df.groupBy(*group_cols, "slot").agg(
        count("a").alias("n_pairs"),
        expr(f"if(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS corr"),
    )
    names_a, names_b = (", ".join(map(text_literal, side)) for side in zip(*pairs))
    return corr_df.selectExpr(
        *group_cols,
        f"array({names_a})[slot] AS col_a",
        f"array({names_b})[slot] AS col_b",
        "n_pairs",
        "if(abs(corr) > 1, sign(corr), corr) AS corr",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full matrix in long format, or no rows for empty input. One triangle is computed and mirrored."""
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs = "array_distinct(array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b)))"
    exact_diagonal = expr("if(col_a = col_b, sign(corr), corr)")
    matrix_df = upper_triangle_df.select(
        explode(expr(symmetric_pairs)).alias("names"),
        "n_pairs",
        exact_diagonal.alias("corr"),
    )
    return matrix_df.select("names.*", "n_pairs", "corr")
