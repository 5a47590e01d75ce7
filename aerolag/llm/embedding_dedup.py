"""Group near-duplicate embeddings using LSH on binary codes, with exact verification on the vectors.

Identical vectors are first deduplicated into a single node. Each LSH table then buckets the nodes by
a few bits of their codes, so this step shuffles codes rather than vectors. Within a bucket, confidence
bounds on the estimated cosine similarity select candidate pairs, each only in the first table where
it collides. Vectors are joined in for candidates only, and each task emits a link count and one
union-find edge per node instead of the pairs themselves.

Oversized buckets are split into blocks, and each pair of blocks (a *tile*) is one unit of work. A huge
group of near-duplicates, whose links must all be counted, is thus distributed with bounded memory.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    xxhash64,
)

from aerolag.llm.arrays import matrix_to_binary, list_array, binary_to_matrix
from aerolag.llm.binary_codes import MIN_CODE_BITS, quantizer
from aerolag.llm.components import connected_components, with_representatives
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tasks import Batches, map_batches, map_groups, run_bounds
from aerolag.operators.lookup import lookup_join, disable_broadcast

_MIN_KEY_BITS = 4


@dataclass(frozen=True)
class VectorSimilarityRule:
    """Links two vectors when their cosine similarity is at least ``threshold``.

    ``risk`` bounds the false negative probability for a pair exactly at the threshold; closer pairs are
    missed far less often. ``block_rows`` is the block size: larger blocks need fewer tables but more compute.
    """

    threshold: float = 0.9
    risk: float = 2e-4
    block_rows: int = 768
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")


@dataclass(frozen=True)
class _LshTables:
    """``n_tables`` LSH tables, each keyed on ``key_bits`` randomly sampled code bits."""

    rule: VectorSimilarityRule
    key_bits: int
    n_tables: int

    @classmethod
    def for_size(cls, n_nodes: int, rule: VectorSimilarityRule) -> _LshTables:
        """Size the tables so an average bucket fits well within a block and the miss rate is at most ``risk / 2``."""
        key_bits = max(
            _MIN_KEY_BITS, (3 * n_nodes // (2 * rule.block_rows)).bit_length()
        )
        n_bits = 2 * MIN_CODE_BITS
        flip_prob = math.acos(rule.threshold) / math.pi
        hamming_pmf = np.array(
            [
                math.comb(n_bits, k) * flip_prob**k * (1 - flip_prob) ** (n_bits - k)
                for k in range(n_bits + 1)
            ]
        )
        table_miss_prob = 1 - (1 - np.arange(n_bits + 1) / n_bits) ** key_bits
        return cls(
            rule,
            key_bits,
            next(
                n for n in count(1) if hamming_pmf @ table_miss_prob**n <= rule.risk / 2
            ),
        )

    def keys(self, codes: np.ndarray, dimension: int) -> np.ndarray:
        """Return the bucket keys, indexed as ``keys[vector, table]``."""
        signs = quantizer(dimension, self.rule.seed).signs(codes)
        sampled_bits = np.random.default_rng(self.rule.seed).integers(
            signs.shape[1], size=(self.key_bits, self.n_tables)
        )
        return functools.reduce(
            lambda acc, bits: 2 * acc + signs[:, bits], sampled_bits, np.int64(0)
        )


def embedding_groups(
    vectors: DataFrame, rule: VectorSimilarityRule = VectorSimilarityRule()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Every link is verified by computing cosine similarity in double precision. ``n_links`` counts the
    other rows that are directly linked, ``component_id`` is the minimum id in the connected component,
    and ``kept`` marks the row with that id. Vectors that are null, empty or zero, or that contain a null
    or non-finite value, are never linked; neither are vectors of different dimensions. Duplicate rows
    count as separate vectors, and null ids sort last. Other columns are ignored.
    """
    vectors_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    vectors_df = vectors_df.selectExpr(
        "vec_id", f"if({is_valid}, embedding, NULL) AS embedding"
    )
    with ScratchDir(vectors.sparkSession, "embedding-dedup") as scratch:
        nodes = vectors_df.filter("embedding IS NOT NULL").groupBy("embedding")
        nodes = nodes.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        nodes = scratch.store(nodes.withColumn("node", monotonically_increasing_id()))
        edges = scratch.store(
            _find_similarity_edges(
                nodes, _LshTables.for_size(nodes.count(), rule), scratch
            )
        )
        components = connected_components(edges.select("node", "root"), scratch)
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_groups = with_representatives(
            nodes.drop("embedding"), components, scratch
        ).join(link_counts, "node", "left")
        node_groups = node_groups.selectExpr(
            "node", "leader", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        node_groups = disable_broadcast(
            node_groups.join(nodes.select("node", "embedding"), "node")
        )
        groups = vectors_df.join(node_groups, "embedding", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        return materialize(groups, "embedding-groups").withColumn(
            "kept", expr("vec_id <=> component_id")
        )


def _find_similarity_edges(
    nodes: DataFrame, tables: _LshTables, scratch: ScratchDir
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` and union-find ``root`` in that tile."""
    schema = "node long, dimension int, code binary, keys array<long>"
    encoded_df = scratch.store(
        map_batches(
            nodes.select("node", "embedding"),
            lambda batches: _encode(batches, tables),
            schema,
        )
    )
    bucket_columns = ["dimension", "table", "key"]
    bucket_members = encoded_df.selectExpr(
        "node", "dimension", "code", "posexplode(keys) AS (`table`, key)"
    )
    block_counts = bucket_members.groupBy(*bucket_columns).agg(
        ceil(F.count("*") / tables.rule.block_rows).alias("n_blocks")
    )
    tiles = (
        lookup_join(
            bucket_members,
            scratch.store(block_counts.filter("n_blocks > 1")),
            bucket_columns,
        )
        .fillna(1, "n_blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .withColumn(
            "tile",
            xxhash64(
                *bucket_columns, least("block", "other"), greatest("block", "other")
            ),
        )
        .selectExpr(
            "tile",
            "dimension",
            "`table`",
            "int(sign(block - other)) AS side",
            "node",
            "code",
        )
    )

    def map_tiles(df: DataFrame, func: Callable, output_schema: str) -> DataFrame:
        def process_batch(batch: pa.RecordBatch) -> Batches:
            bounds = pairwise(run_bounds(batch["tile"].to_numpy()))
            yield pa.concat_batches(
                [
                    func(batch[start:end].sort_by("node"), tables)
                    for start, end in bounds
                ]
            )

        return map_groups(df, "tile", process_batch, output_schema)

    candidates = map_tiles(tiles, _select_candidate_rows, tiles.schema.toDDL())
    candidate_vectors = candidates.join(disable_broadcast(nodes.drop("first")), "node")
    return map_tiles(
        candidate_vectors, _verify_candidate_pairs, "node long, n_links long, root long"
    )


def _encode(batches: Batches, tables: _LshTables) -> Batches:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique().to_pylist():
            rows = batch.filter(pc.equal(dimensions, dimension))
            vectors = _rescale_embeddings(rows["embedding"])
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = quantizer(dimension, tables.rule.seed).encode(unit_vectors)
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "dimension": np.full(len(rows), dimension, np.int32),
                    "code": matrix_to_binary(codes),
                    "keys": list_array(
                        tables.keys(codes, dimension).ravel(),
                        np.full(len(rows), tables.n_tables),
                    ),
                }
            )


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidate_pairs(
    tile: pa.RecordBatch, tables: _LshTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find pairs whose codes may reach the threshold, excluding those that collide in an earlier table.

    Returns the indices of the rows involved, and the left and right side of each pair as indices into that subset.
    """
    rule = tables.rule
    dimension = tile["dimension"][0].as_py()
    table = tile["table"][0].as_py()
    codes = binary_to_matrix(tile["code"], np.uint8)
    sides = tile["side"].to_numpy()
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    is_candidate = quantizer(dimension, rule.seed).may_reach(
        codes[left_rows], codes[right_rows], rule.threshold, rule.risk / 2
    )
    left, right = np.nonzero(is_candidate if sides.any() else np.triu(is_candidate, 1))
    left, right = left_rows[left], right_rows[right]
    if len(left):
        for keys in tables.keys(codes, dimension).T[:table]:
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
    is_paired = np.bincount(np.concatenate((left, right)), minlength=len(tile)) > 0
    subset_indices = is_paired.cumsum() - 1
    return np.flatnonzero(is_paired), subset_indices[left], subset_indices[right]


def _select_candidate_rows(tile: pa.RecordBatch, tables: _LshTables) -> pa.RecordBatch:
    return tile.take(_find_candidate_pairs(tile, tables)[0])


def _verify_candidate_pairs(tile: pa.RecordBatch, tables: _LshTables) -> pa.RecordBatch:
    candidate_indices, left, right = _find_candidate_pairs(tile, tables)
    rows = tile.take(candidate_indices)
    if len(rows):
        vectors = _rescale_embeddings(rows["embedding"])
        dot_products = vectors @ vectors.T
        norms = np.sqrt(dot_products.diagonal())
        is_link = (
            dot_products[left, right] / (norms[left] * norms[right])
            >= tables.rule.threshold
        )
        left, right = left[is_link], right[is_link]

    src = np.concatenate((left, right))
    dst = np.concatenate((right, left))
    n_links = np.bincount(src, rows["copies"].to_numpy()[dst], len(rows)).astype(
        np.int64
    )
    roots = np.arange(len(rows))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    links = pa.record_batch(
        {"node": rows["node"], "n_links": n_links, "root": rows["node"].take(roots)}
    )
    return links.filter(pa.array(n_links > 0))
