"""Split a corpus into size-bounded shards using extendible hashing.

A shard is the set of documents whose key hashes share a bit prefix. An oversized bucket is split on
the next bit without affecting other buckets, so as the corpus grows, documents only move out of
shards that overflowed. A shard ID is its hash prefix with a leading 1 bit: 1 is the whole corpus,
and the children of ``n`` are ``2n`` and ``2n + 1``.

The directory is a lookup table from hash prefix to bucket depth. It is built from size statistics
only, and another level is added only under slots that are still oversized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from aerolag.functions.sql_text import quoted
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import text_or_empty
from aerolag.operators.lookup import lookup_join
from aerolag.sources.output import get_overwrite_writer

SHARD_ID = "shard_id"
DEFAULT_SHARD_BYTES = 32 << 20
HASH_BITS = 62

_SPARE_BITS = 3
_BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class _DirectoryLevel:
    """One level of the hash directory.

    ``slots`` maps each ``bits``-bit prefix to its bucket ``depth``, or to null if a deeper level resolves it.
    """

    bits: int
    slots: DataFrame


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a ``shard_id`` column such that each shard holds at most ``max_bytes`` of UTF-8 ``text``.

    A document larger than the limit gets its own shard. Null text counts as zero bytes, and null is a
    valid key. Rows with the same key share a shard unless their total size exceeds the limit. No hash
    prefix can separate such rows, so they are salted and rehashed individually. An existing
    ``shard_id`` column is replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.select(
        struct(*map(quoted, docs.drop(SHARD_ID).columns)).alias("row"),
        _shard_hash(*map(quoted, keys)).alias("hash"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    with ScratchDir(docs.sparkSession, "shard-sizes") as scratch:
        sizes = scratch.store(_aggregate_sizes_by_hash(rows))
        oversized_keys = sizes.filter(
            f"n_bytes > {max_bytes} AND n_rows > 1"
        ).selectExpr("hash", "true AS overflows")
        if not oversized_keys.isEmpty():
            flagged = lookup_join(
                rows, materialize(oversized_keys, "overflowing-keys"), ["hash"]
            )
            salted = flagged.filter("overflows").withColumn(
                "hash", _shard_hash("hash", monotonically_increasing_id())
            )
            salted = materialize(salted, "rehashed-rows")
            rows = flagged.filter("overflows IS NULL").union(salted)
            sizes = sizes.filter(f"n_bytes <= {max_bytes} OR n_rows = 1").union(
                _aggregate_sizes_by_hash(salted)
            )
        directory = _build_hash_directory(sizes, max_bytes)

    for level in directory:
        slots = level.slots.select("slot", col("depth").alias(f"depth_{level.bits}"))
        rows = lookup_join(
            rows.withColumn("slot", _hash_prefix(level.bits)), slots, ["slot"]
        )
    depth_sql = f"coalesce({', '.join(f'depth_{level.bits}' for level in directory)})"
    return rows.selectExpr(
        "row.*",
        f"shiftright(hash + {1 << HASH_BITS}L, {HASH_BITS} - {depth_sql}) AS {SHARD_ID}",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign shards, write each as one Parquet file under ``path/shard_id=N``, and return the written table."""
    sharded = assign_shards(docs, max_bytes, keys)
    get_overwrite_writer(sharded.repartition(SHARD_ID), path).partitionBy(
        SHARD_ID
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def hash_prefix(shard_id: Column) -> Column:
    """Return the prefix shared by all hashes in a shard, as a string of bits."""
    return substring(F.bin(shard_id), 2, HASH_BITS)


def _shard_hash(*columns: str | Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits)


def _aggregate_sizes_by_hash(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_rows")
    )


def _build_hash_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    """Build the directory levels, mapping each slot to its shortest prefix whose bucket fits in ``max_bytes``.

    This is equivalent to repeatedly splitting oversized buckets, but takes only one pass per level.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_rows")]
    corpus_bytes = sizes.agg(*sum_exprs).first().n_bytes or 0
    levels = []
    min_depth = 0
    bits = (corpus_bytes // max_bytes).bit_length() + _SPARE_BITS
    while True:
        prefixes = (
            sizes.groupBy(_hash_prefix(bits).alias("slot"))
            .agg(*sum_exprs)
            .selectExpr("*", f"explode(sequence({min_depth}, {bits})) AS depth")
            .selectExpr("*", f"shiftright(slot, {bits} - depth) AS prefix")
        )
        fits_sql = (
            f"n_bytes <= {max_bytes} OR n_rows = 1 OR depth = {HASH_BITS} AS fits"
        )
        buckets = (
            prefixes.groupBy("depth", "prefix")
            .agg(*sum_exprs)
            .selectExpr("depth", "prefix", fits_sql)
        )
        slots = prefixes.join(buckets, ["depth", "prefix"]).groupBy("slot")
        slots = materialize(
            slots.agg(expr("min(if(fits, depth, NULL)) AS depth")), "shard-directory"
        )
        levels.append(_DirectoryLevel(bits, slots))
        oversized = slots.filter("depth IS NULL")
        if oversized.isEmpty():
            return levels
        sizes = sizes.join(oversized, _hash_prefix(bits) == col("slot"), "left_semi")
        min_depth = bits + 1
        bits = min(bits + _BITS_PER_LEVEL, HASH_BITS)
