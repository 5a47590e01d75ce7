"""Fact-to-lookup joins: broadcast if the lookup table's measured size allows, otherwise shuffle and salt hot keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from aerolag.functions.sql_text import quoted
from aerolag.operators.columns import ROW_ID
from aerolag.operators.skew import (
    SAMPLES_PER_SLICE,
    sample_slices,
    compute_slice_count,
    compute_task_count,
)
from aerolag.runtime import create_local_dataframe

BROADCAST_BYTES_KEY = "spark.aerolag.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated in-memory size against the broadcast threshold; compressed size on disk is a poor proxy."""
    row_bytes_sql = " + ".join(
        [f"{ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)]
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({name}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"24 + coalesce(octet_length(to_json({name})), 0)"
    return "8"


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that grows with the data.

    Without the hint, Spark estimates sizes from compressed files and may broadcast tables with many
    millions of rows.
    """
    return df.hint("merge")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    match_nulls: bool = False,
    small: bool | None = None,
    fact_counts: str | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``fact_df`` on ``keys``, appending its non-key columns.

    The fact columns keep their order. Duplicate keys in ``lookup_df`` fan out the matching fact rows.

    ``small`` says whether ``lookup_df`` can be broadcast; if omitted, its size is measured. A larger
    table uses a shuffle join, with salting to spread each hot key of ``fact_df`` over many tasks.
    Detecting hot keys takes two passes over ``fact_df``. To skip them, set ``fact_counts`` to a column
    of ``lookup_df`` with the fact row count per key; this assumes keys missing from ``lookup_df`` are rare.
    """
    if small is None:
        small = fits_broadcast(lookup_df)
    if not small and not fact_df.isStreaming:
        salt_counts = (
            _salt_counts_from_key_counts(fact_df, lookup_df, keys, fact_counts)
            if fact_counts
            else _estimate_salt_counts(fact_df, keys)
        )
        if salt_counts:
            fact_df, lookup_df = _salt_join_inputs(
                fact_df, lookup_df, keys, salt_counts
            )
            return _join(
                fact_df,
                disable_broadcast(lookup_df),
                [*keys, "_salt"],
                how,
                match_nulls,
            ).drop("_salt")
    return _join(
        fact_df,
        broadcast(lookup_df) if small else disable_broadcast(lookup_df),
        keys,
        how,
        match_nulls,
    )


def join_large_lookups(
    fact_df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join several lookup tables that are too large to broadcast, each paired with its unique join keys.

    Counting and sampling use the unjoined ``fact_df``, so hot key detection does not repeat any shuffle.
    The partition count of each join scales with the number of fact rows.
    """
    n_rows = fact_df.count() if lookups and not fact_df.isStreaming else 0
    joined_df = fact_df
    n_tasks = compute_task_count(fact_df.sparkSession, n_rows)
    for lookup_df, keys in lookups:
        if salt_counts := _estimate_salt_counts(fact_df, keys, n_rows):
            joined_df, lookup_df = _salt_join_inputs(
                joined_df, lookup_df, keys, salt_counts
            )
            keys = [*keys, "_salt"]
        if n_tasks:
            joined_df = joined_df.repartition(n_tasks, *map(quoted, keys))
        joined_df = _join(
            joined_df, disable_broadcast(lookup_df), keys, "left", match_nulls=False
        ).drop("_salt")
    return joined_df


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _estimate_salt_counts(
    fact_df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its salt count: the number of slices it spans, estimated from a sample."""
    sample_counts = Counter(
        sample_slices(fact_df, xxhash64(*map(quoted, keys)), n_rows)
    )
    return {
        key: n // SAMPLES_PER_SLICE
        for key, n in sample_counts.items()
        if n >= 2 * SAMPLES_PER_SLICE
    }


def _salt_counts_from_key_counts(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count_col: str
) -> dict[int, int]:
    """Like ``_estimate_salt_counts``, but without scanning ``fact_df``. The slice count bounds the result size."""
    n_rows = lookup_df.agg(F.sum(quoted(count_col))).first()[0] or 0
    rows_per_slice = max(
        1, n_rows // compute_slice_count(lookup_df.sparkSession, n_rows)
    )
    salt_counts_df = lookup_df.select(
        _key_hash(fact_df, keys),
        expr(f"{quoted(count_col)} div {rows_per_slice}L").alias("_salts"),
    )
    return dict(salt_counts_df.filter("_salts >= 2").collect())


def _key_hash(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(
        *(col(quoted(key)).cast(fact_df.schema[key].dataType) for key in keys)
    )


def _salt_join_inputs(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's fact rows across its salts and replicate its lookup rows once per salt."""
    # Safe to broadcast: one row per hot key, so fewer rows than there are slices.
    hot_keys_df = broadcast(
        create_local_dataframe(
            fact_df.sparkSession, salt_counts.items(), "_hot_key bigint, _salts int"
        )
    )
    key_hash = _key_hash(fact_df, keys)
    n_salts = coalesce("_salts", lit(1))
    # Derive the salt from the row's content so that it is deterministic across task retries.
    hash_cols = [ROW_ID] if ROW_ID in fact_df.columns else map(quoted, fact_df.columns)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    return (
        with_salt(fact_df, pmod(F.hash(*hash_cols), n_salts)),
        with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1))),
    )
