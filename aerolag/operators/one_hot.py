"""One-hot encoding with a persisted vocabulary that retains every category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from aerolag.functions.categories import non_null_values
from aerolag.functions.sql_text import quoted, text_literal
from aerolag.operators.lookup import fits_broadcast, lookup_join
from aerolag.operators.ordering import with_row_number
from aerolag.runtime import cached
from aerolag.sources.output import store

# Values used verbatim in column names: short codes and capitalised words. No two matches differ only in case.
_PLAIN_VALUE_PATTERN = r"\A([A-Z0-9]{1,3}|[A-Z][a-z]{3,14})\z"
_NAME_STEM_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """The categories observed in a set of string columns.

    ``table`` has ``width`` rows with ``column_name``, ``category``, ``position`` (0-based, ordered by
    column and then by code point), ``n_rows`` and ``safe_name``. ``safe_name`` depends only on the column
    and the value, so it is stable across fits, e.g. ``arr_airport_JFK``. A value that could be invalid or
    ambiguous in a column name is sanitized and suffixed with a hash.
    """

    columns: Sequence[str]
    table: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], path: str) -> Vocabulary:
        """Build the vocabulary in a single pass and write it to ``path``."""
        values_df = df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, columns))})) AS (slot, category)"
        )
        counts_df = (
            values_df.filter("category IS NOT NULL")
            .groupBy("slot", "category")
            .agg(count("*").alias("n_rows"))
        )
        stem_sql = f"btrim(left(regexp_replace(category, '[^A-Za-z0-9]+', '_'), {_NAME_STEM_LENGTH}), '_')"
        hashed_name_sql = f"concat({stem_sql}, '_', left(md5(concat(column_name, '=', category)), 16))"
        safe_name_sql = f"concat(column_name, '_', if(category RLIKE {text_literal(_PLAIN_VALUE_PATTERN)}, category, {hashed_name_sql}))"
        with cached(counts_df):
            width = counts_df.count()
            indexed_df = with_row_number(
                counts_df, [], ["slot", "category"], n_rows=width
            ).selectExpr(
                f"array({', '.join(map(text_literal, columns))})[slot] AS column_name",
                "category",
                "CAST(position - 1 AS INT) AS position",
                "n_rows",
            )
            return cls(
                tuple(columns),
                store(indexed_df.withColumn("safe_name", expr(safe_name_sql)), path),
                width,
            )

    @classmethod
    def load(cls, spark: SparkSession, columns: Sequence[str], path: str) -> Vocabulary:
        vocabulary_df = spark.read.parquet(path)
        return cls(tuple(columns), vocabulary_df, vocabulary_df.count())

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add a sparse encoding: ``positions`` (ascending vocabulary indices), ``n_unseen`` and ``width``."""
        encoded_cols = {
            "positions": non_null_values(list(self._found.values())),
            "n_unseen": self._n_unseen(),
        }
        return (
            self._looked_up(df)
            .withColumns(encoded_cols | {"width": lit(self.width)})
            .drop(*self._found.values())
        )

    def without_unseen(self, df: DataFrame) -> DataFrame:
        """Replace out-of-vocabulary values with null and count them in ``n_unseen``."""
        known_values = {
            name: when(isnotnull(position_col), col(quoted(name)))
            for name, position_col in self._found.items()
        }
        counted_df = self._looked_up(df).withColumn("n_unseen", self._n_unseen())
        return counted_df.withColumns(known_values).drop(*self._found.values())

    def widen(self, df: DataFrame) -> DataFrame:
        """Replace the columns with one boolean column per category, uncapped. Null and unseen values are all false.

        The categories define the output schema, so they are collected to the driver. ``with_positions`` avoids this.
        """
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.columns
        ]
        levels = sorted(self.table.collect(), key=lambda level: level.position)
        hash_cols = {name: f"_hash_{index}" for index, name in enumerate(self.columns)}

        def build_indicator_sql(level: Row) -> str:
            """Build a category's indicator. Each value is hashed once; strings are compared only on a hash match."""
            name = level.column_name
            literal = text_literal(level.category)
            return f"{hash_cols[name]} = hash({literal}) AND {quoted(name)} <=> {literal} AS {quoted(level.safe_name)}"

        hashed_df = df.selectExpr(
            "*",
            *(
                f"hash(string({quoted(name)})) AS {hash_col}"
                for name, hash_col in hash_cols.items()
            ),
        )
        return hashed_df.selectExpr(
            *passthrough_cols, *map(build_indicator_sql, levels)
        )

    def store_wide(self, df: DataFrame, path: str) -> DataFrame:
        """Write the one-hot encoded table as Parquet.

        Statistics are disabled for the indicator columns. The writer would update them for every value,
        yet nearly every page contains both true and false, so they would not help with page skipping.
        """
        wide_df = self.widen(df)
        statistics_options = [
            f"parquet.column.statistics.enabled#{name}"
            for name in set(wide_df.columns) - set(df.columns)
        ]
        return store(
            wide_df,
            path,
            dict.fromkeys(
                [*statistics_options, "parquet.size.statistics.enabled"], "false"
            ),
        )

    @property
    def _found(self) -> dict[str, str]:
        """Map each input column to the temporary column where ``_looked_up`` puts its vocabulary position."""
        return {name: f"_position_{index}" for index, name in enumerate(self.columns)}

    def _looked_up(self, df: DataFrame) -> DataFrame:
        can_broadcast = fits_broadcast(self.table)
        for name, position_col in self._found.items():
            levels_df = self.table.filter(col("column_name") == name)
            levels_df = levels_df.selectExpr(
                f"category AS {quoted(name)}", f"position AS {position_col}"
            )
            df = lookup_join(df, levels_df, [name], small=can_broadcast)
        return df

    def _n_unseen(self) -> Column:
        unseen_flags = (
            f"int({quoted(name)} IS NOT NULL AND {position_col} IS NULL)"
            for name, position_col in self._found.items()
        )
        return expr(" + ".join(unseen_flags))
