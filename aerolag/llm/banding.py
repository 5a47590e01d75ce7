"""LSH banding: cluster similarity sketches into components of exactly verified edges, using only DataFrame operations.

To avoid enumerating all pairs in a bucket, each member is first compared with the bucket's *hub*, the
member with the most copies. This connects a cluster of near duplicates with one comparison per member.
Only members that remain in different components are then compared pairwise, so the components are the
same as if all pairs in every bucket had been verified.

Two cheap prefilters prune most pairs before verification: a digest of the sketches and, for members
that the hub pass did not connect, a parity bitmap that gives an exact upper bound on the similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, explode, expr, max_by

from aerolag.llm.components import connected_components
from aerolag.llm.scratch import ScratchDir
from aerolag.operators.lookup import lookup_join

# A digest packs two bits of each sketch coordinate into 64-bit words.
COORDINATES_PER_WORD = 32

_DIGEST_FALSE_NEGATIVE_RATE = 1e-6
_LOW_BITS_MASK = 0x5555555555555555
_PARITY_WORDS = 16
_TILE_MEMBERS = 1024


@dataclass(frozen=True)
class Banding:
    """LSH parameters: sketches of ``bands * rows`` coordinates and a Jaccard similarity threshold of ``percent``."""

    percent: int
    bands: int
    rows: int

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    @property
    def digest_words(self) -> int:
        return math.ceil(self.coordinates / COORDINATES_PER_WORD)

    def may_be_similar(self, digest_col: str, other_digest_col: str) -> Column:
        """Prefilter pairs by digest Hamming distance, with a false negative rate below one in a million."""
        n = self.coordinates
        p_mismatch = (1 - self.percent / 100) * 3 / 4
        max_distance, tail_prob = n, 0.0
        while (
            tail_prob := tail_prob
            + math.comb(n, max_distance)
            * p_mismatch**max_distance
            * (1 - p_mismatch) ** (n - max_distance)
        ) < _DIGEST_FALSE_NEGATIVE_RATE:
            max_distance -= 1
        xor_exprs = (
            f"({digest_col}[{word}] ^ {other_digest_col}[{word}])"
            for word in range(self.digest_words)
        )
        distance_expr = " + ".join(
            f"bit_count(({bits} | shiftright({bits}, 1)) & {_LOW_BITS_MASK}L)"
            for bits in xor_exprs
        )
        return expr(f"{distance_expr} <= {max_distance}")


class SimilarityRule(Protocol):
    """Interface for deciding whether two texts are near duplicates."""

    banding: Banding

    def shingle_hashes(self, texts: DataFrame) -> DataFrame:
        """Map rows of ``node`` and ``text`` to ``node`` and ``shingles``, its distinct 64-bit shingle hashes."""

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return ``node`` and ``other`` for the pairs whose ``text`` and ``other_text`` are similar."""


@dataclass(frozen=True)
class Candidates:
    """LSH candidates: the ``members`` of multi-node buckets with their ``hub``, and those ``nodes`` with digests."""

    members: DataFrame
    nodes: DataFrame


def find_candidates(sketches: DataFrame, scratch: ScratchDir) -> Candidates:
    """Find the nodes that share a bucket and select a hub for each bucket.

    ``sketches`` has one row of ``node``, ``copies``, ``buckets`` and ``digest`` per node, and is scanned repeatedly.
    """
    members = sketches.select("node", "copies", explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        members.groupBy("bucket").count().filter("count > 1")
    )
    members = scratch.store(
        lookup_join(
            members, shared_buckets, ["bucket"], how="inner", fact_counts="count"
        ).drop("count")
    )
    # Break ties consistently across buckets so that each node is compared with few distinct hubs.
    hub_priority = expr("shiftleft(least(copies, 2147483647), 32) + hash(node)")
    hubs = scratch.store(
        members.groupBy("bucket").agg(max_by("node", hub_priority).alias("hub"))
    )
    nodes = sketches.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    return Candidates(
        scratch.store(members.select("bucket", "node").join(hubs, "bucket")),
        scratch.store(nodes),
    )


def find_verified_components(
    candidates: Candidates, texts: DataFrame, rule: SimilarityRule, scratch: ScratchDir
) -> DataFrame:
    """Return the ``connected_components`` of the verified edges between nodes that share a bucket.

    ``texts`` must have at least one row of ``node`` and ``text`` for each candidate.
    """
    texts = scratch.store(texts.select("node", "text").distinct())

    def join_both_sides(
        pairs: DataFrame, lookup_df: DataFrame, col_name: str
    ) -> DataFrame:
        other_df = lookup_df.selectExpr(
            "node AS other", f"{col_name} AS other_{col_name}"
        )
        return pairs.join(lookup_df, "node").join(other_df, "other")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return scratch.store(rule.similar_pairs(join_both_sides(pairs, texts, "text")))

    non_hub_members = candidates.members.filter("node != hub")
    hub_pairs = join_both_sides(
        non_hub_members.selectExpr("node", "hub AS other").distinct(),
        candidates.nodes,
        "digest",
    )
    hub_pairs = hub_pairs.filter(
        rule.banding.may_be_similar("digest", "other_digest")
    ).select("node", "other")
    components = connected_components(verify_pairs(scratch.store(hub_pairs)), scratch)

    labelled_members = non_hub_members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved_members = scratch.store(
        _filter_multi_component_buckets(scratch.store(labelled_members), scratch)
    )
    if unresolved_members.isEmpty():
        return components
    parity_bitmaps = _compute_parity_bitmaps(
        rule.shingle_hashes(texts.join(unresolved_members, "node", "left_semi"))
    )
    signatures = scratch.store(parity_bitmaps.join(candidates.nodes, "node"))
    candidate_pairs = scratch.store(
        _find_cross_component_pairs(
            unresolved_members.join(signatures, "node"), rule.banding
        )
    )
    if (
        candidate_pairs.isEmpty()
        or (new_edges := verify_pairs(candidate_pairs)).isEmpty()
    ):
        return components
    return connected_components(components.union(new_edges), scratch)


def _filter_multi_component_buckets(
    members: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Keep the members of multi-component buckets, adding each bucket's ``largest`` component and ``n_tiles``."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        ceil(F.sum("count") / _TILE_MEMBERS).alias("n_tiles"),
        count("*").alias("n_components"),
    )
    return members.join(
        scratch.store(bucket_stats.filter("n_components > 1")), "bucket"
    )


def _compute_parity_bitmaps(shingle_sets: DataFrame) -> DataFrame:
    """Compute each shingle set's ``size`` and a ``parity`` bitmap in which every shingle toggles one bit."""
    shingle_bits = shingle_sets.selectExpr(
        "node", "explode_outer(shingles) AS shingle"
    ).selectExpr(
        "node",
        f"shiftright(shingle, 6) & {_PARITY_WORDS - 1} AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    word_exprs = ", ".join(
        f"bit_xor(if(word = {word}, bit, 0L))" for word in range(_PARITY_WORDS)
    )
    return shingle_bits.groupBy("node").agg(
        count("*").alias("size"), expr(f"array({word_exprs}) AS parity")
    )


def _find_cross_component_pairs(members: DataFrame, banding: Banding) -> DataFrame:
    """Pair each member outside its bucket's largest component with possibly similar members of other components.

    To handle skew, the join is salted: each bucket is split into tiles and these members are replicated
    to every tile, which spreads a hot bucket over many tasks.
    The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    minority_members = members.filter("component != largest").selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    salted_members = members.selectExpr(
        "bucket",
        "pmod(xxhash64(node), n_tiles) AS tile",
        "node AS other",
        *(
            f"{name} AS other_{name}"
            for name in ("component", "digest", "size", "parity")
        ),
    )
    distance_expr = " + ".join(
        f"bit_count(parity[{word}] ^ other_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return (
        minority_members.join(salted_members, ["bucket", "tile"])
        .filter("other_component = largest OR other_component < component")
        .filter(
            f"{100 + banding.percent} * ({distance_expr}) <= {100 - banding.percent} * (size + other_size)"
        )
        .filter(banding.may_be_similar("digest", "other_digest"))
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
