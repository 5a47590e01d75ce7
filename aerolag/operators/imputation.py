"""Median imputation for numeric columns, fitted on one DataFrame and applicable to others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolag.functions.sql_text import as_number, double_literal
from aerolag.operators.columns import with_expressions
from aerolag.operators.profiling import RANK_ACCURACY, summarize
from aerolag.runtime import create_local_dataframe
from aerolag.sources.output import store

_FILL_VALUES_SCHEMA = "column_name string, fill_value double"


@dataclass(frozen=True)
class FillValues:
    """Per-column replacement values for null and NaN. A value of ``None`` leaves them null."""

    values: Mapping[str, float | None]

    @classmethod
    def exact_medians(cls, df: DataFrame, columns: Sequence[str]) -> FillValues:
        """Compute each column's exact median, averaging the two middle values for an even count."""
        return cls(
            {
                name: summary.quantiles[0]
                for name, summary in summarize(df, columns, [0.5]).items()
            }
        )

    @classmethod
    def approximate_medians(cls, df: DataFrame, columns: Sequence[str]) -> FillValues:
        """Estimate each column's median from a fixed-size sketch, with rank error within ``1 / RANK_ACCURACY``."""
        medians_df = df.selectExpr(
            *(
                f"percentile_approx({as_number(name)}, 0.5, {RANK_ACCURACY})"
                for name in columns
            )
        )
        return cls(dict(zip(columns, medians_df.first())))

    def apply(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute the columns as doubles to avoid truncation. ``count_as`` adds a per-row count of imputed values."""
        fill_exprs = {
            name: f"coalesce({as_number(name)}, {double_literal(value)})"
            for name, value in self.values.items()
        }
        if count_as:
            fillable_cols = [
                name for name, value in self.values.items() if value is not None
            ]
            fill_exprs[count_as] = " + ".join(
                [
                    "0",
                    *(
                        f"CAST({as_number(name)} IS NULL AS INT)"
                        for name in fillable_cols
                    ),
                ]
            )
        return with_expressions(df, fill_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        store(
            create_local_dataframe(
                spark, self.values.items(), _FILL_VALUES_SCHEMA
            ).coalesce(1),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillValues:
        return cls(
            dict(
                map(
                    tuple,
                    spark.read.schema(_FILL_VALUES_SCHEMA).parquet(path).collect(),
                )
            )
        )
