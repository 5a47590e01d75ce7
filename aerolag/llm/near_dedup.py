"""Near-duplicate document grouping using fast similarity sketching, LSH banding and exact verification.

The sketch is from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). Each round
hashes every shingle into one of ``t`` bins, and a bin keeps the minimum value from the first round
that hits it. After ``t`` such rounds, round ``t + j`` sends all shingles to bin ``j``, so every bin is
filled. A long text needs only one round, yet the fraction of matching bins is an unbiased estimate of
the Jaccard similarity with the Chernoff bounds of ``t`` independent MinHashes.

Documents with identical shingle sets are collapsed into one node before bucketing.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, monotonically_increasing_id, struct

from aerolag.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from aerolag.llm.banding import (
    COORDINATES_PER_WORD,
    Banding,
    find_candidates,
    find_verified_components,
)
from aerolag.llm.components import with_representatives
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    doc_key_exprs,
    select_id_and_text,
)
from aerolag.llm.tasks import map_slices
from aerolag.llm.words import WordSplitter, sequence_hashes
from aerolag.operators.lookup import lookup_join

_WORD_SPLITTER = WordSplitter((r"[^\x20\x09-\x0D]",), lowered="[A-Z]")
_EMPTY_BIN = np.uint64(2**64 - 1)
_SLICE_BYTES = 900_000


@dataclass(frozen=True)
class DocumentSimilarityRule:
    """Match documents whose sets of ``shingle_words``-word shingles meet the Jaccard threshold in ``banding``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shorter text is a single
    shingle. The default bands miss fewer than 1 in 10,000 pairs at exactly 75% similarity.
    """

    shingle_words: int = 5
    banding: Banding = Banding(percent=75, bands=48, rows=6)

    def shingle_hashes(self, texts: DataFrame) -> DataFrame:
        def hash_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles, sizes = _compute_shingle_sets(batch["text"], self.shingle_words)
            return pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": list_array(shingles.view(np.int64), sizes),
                }
            )

        return map_slices(texts, hash_shingles, "node long, shingles array<long>")

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        return map_slices(
            pairs,
            lambda batch: _filter_similar_pairs(batch, self),
            "node long, other long",
        )


def near_duplicate_groups(
    docs: DataFrame, rule: DocumentSimilarityRule = DocumentSimilarityRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its component) and ``kept`` flag.

    A text that is null or has no words has no shingles and matches nothing. Each row is compared on
    its own full text. Null ids sort last; rows with the same id and text get the same result.
    Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, rule).selectExpr(
        "doc_id",
        "n_shingles",
        f"nullif(leader.place, {MAX_ID}) AS component_id",
        "place = leader.place AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: DocumentSimilarityRule = DocumentSimilarityRule()
) -> DataFrame:
    """Keep one row, with all its columns, per group of ``near_duplicate_groups``, even if that row is duplicated."""
    leaders = _assign_duplicate_groups(docs, rule).filter(
        "place = leader.place AND version = leader.version"
    )
    leaders = materialize(leaders.groupBy(*DOC_KEY_COLUMNS).count(), "group-leaders")
    deduped = lookup_join(
        docs.select(struct("*").alias("row"), *doc_key_exprs()),
        leaders,
        DOC_KEY_COLUMNS,
        how="inner",
    )
    if not leaders.filter("count > 1").isEmpty():
        deduped = deduped.filter("count = 1").union(
            deduped.filter("count > 1").dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduped.select("row.*")


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch per set, given the concatenated 64-bit ``elements``. An empty set's bins stay empty."""
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    round_bits = (2 * n_bins).bit_length()
    starts = lengths_to_offsets(sizes)
    pending = np.flatnonzero(sizes)
    next_round = 0
    while len(pending):
        # A later round never overwrites an earlier one, so the remaining small sets can run several rounds at once.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(
            elements.take(concat_ranges(starts[pending], sizes[pending]))
            + (rounds + 1) * GOLDEN_GAMMA
        )
        bins = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds - n_bins
        ).view(np.int64)
        values = rounds << (64 - round_bits) | hashes & (_EMPTY_BIN >> round_bits)
        flat_indices = bins + np.repeat(pending * n_bins, sizes[pending])
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        pending = pending[sketches[pending].max(axis=1) == _EMPTY_BIN]
        next_round += len(rounds)
    return sketches


def _assign_duplicate_groups(
    docs: DataFrame, rule: DocumentSimilarityRule
) -> DataFrame:
    """Return each row's document key and the key of its group's representative, ``leader``."""
    texts = select_id_and_text(docs).select("doc_id", *doc_key_exprs(), "text")
    schema = (
        "doc_id long, place long, version int, n_shingles long, "
        "set_sum long, set_xor long, buckets array<long>, digest array<long>"
    )
    fingerprint_cols = ["set_sum", "set_xor"]
    with ScratchDir(docs.sparkSession, "near-dedup") as scratch:
        sketched = map_slices(
            texts, lambda batch: _sketch_batch(batch, rule), schema, _SLICE_BYTES
        )
        sketched = scratch.store(
            sketched.withColumn("node", monotonically_increasing_id())
        )
        unique_sets = sketched.filter("n_shingles > 0").groupBy(*fingerprint_cols)
        unique_sets = unique_sets.agg(
            F.min(struct(*DOC_KEY_COLUMNS, "node")).alias("first"),
            count("*").alias("copies"),
        )
        unique_sets = scratch.store(
            unique_sets.selectExpr(*fingerprint_cols, "first", "first.node", "copies")
        )
        sketches = scratch.store(
            sketched.select("node", "buckets", "digest").join(
                unique_sets.select("node", "copies"), "node"
            )
        )
        candidates = find_candidates(sketches, scratch)
        candidate_keys = scratch.store(
            unique_sets.select("first.*").join(candidates.nodes, "node", "left_semi")
        )
        components = find_verified_components(
            candidates,
            lookup_join(texts, candidate_keys, DOC_KEY_COLUMNS, how="inner"),
            rule,
            scratch,
        )
        leaders = scratch.store(
            with_representatives(unique_sets, components, scratch).select(
                *fingerprint_cols, "leader"
            )
        )
        leader = coalesce("leader", struct(*DOC_KEY_COLUMNS, "node")).alias("leader")
        grouped = sketched.join(leaders, fingerprint_cols, "left").select(
            "doc_id", *DOC_KEY_COLUMNS, "n_shingles", leader
        )
        return materialize(grouped, "near-duplicate-groups")


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the number of hashes per text."""
    words = _WORD_SPLITTER.split(texts)
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(
        sequence_hashes(padded, range(width), len(padded) - width).take(
            concat_ranges(starts[:-1], counts)
        )
    )
    for text_shingles in np.split(shingles, counts.cumsum()):
        text_shingles.sort()
    text_idx = parent_indices(counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _sketch_batch(
    batch: pa.RecordBatch, rule: DocumentSimilarityRule
) -> pa.RecordBatch:
    banding, n_rows = rule.banding, len(batch)
    shingles, sizes = _compute_shingle_sets(batch["text"], rule.shingle_words)
    sketches = mix64(compute_similarity_sketches(shingles, sizes, banding.coordinates))
    buckets = sketches.reshape(n_rows, banding.bands, banding.rows).sum(axis=2)
    shifts = np.arange(banding.coordinates, dtype=np.uint64) % COORDINATES_PER_WORD * 2
    digests = np.add.reduceat(
        (sketches & 3) << shifts,
        range(0, banding.coordinates, COORDINATES_PER_WORD),
        axis=1,
    )

    def reduce_sets(ufunc: np.ufunc) -> np.ndarray:
        return ufunc.reduceat(
            np.append(shingles.view(np.int64), 0), lengths_to_offsets(sizes)[:-1]
        ) * (sizes > 0)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return list_array(
            matrix.view(np.int64).ravel(), np.full(n_rows, matrix.shape[1])
        )

    return pa.record_batch(
        {name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)}
        | {
            "n_shingles": sizes,
            "set_sum": reduce_sets(np.add),
            "set_xor": reduce_sets(np.bitwise_xor),
        }
        | {"buckets": to_list_array(buckets), "digest": to_list_array(digests)}
    )


def _filter_similar_pairs(
    pairs: pa.RecordBatch, rule: DocumentSimilarityRule
) -> pa.RecordBatch:
    """Keep the pairs that meet the Jaccard threshold, comparing the actual shingles rather than their hashes."""

    @functools.lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(rule.shingle_words)))) or {
            tuple(words)
        }

    def meets_threshold(text: bytes, other_text: bytes) -> bool:
        left = get_shingles(text)
        right = get_shingles(other_text)
        n_common = len(left & right)
        return 100 * n_common >= rule.banding.percent * (
            len(left) + len(right) - n_common
        )

    texts = (
        pairs[name].cast(pa.large_binary()).to_pylist()
        for name in ("text", "other_text")
    )
    return pairs.select(["node", "other"]).filter(
        pa.array(map(meets_threshold, *texts), pa.bool_())
    )
