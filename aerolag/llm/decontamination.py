"""Detect benchmark text in a training corpus using spaced seeds, tolerating a few word substitutions.

A seed is a hash of the words selected by a fixed mask that skips some positions. Benchmark seeds
are joined to corpus seeds, and each hit is verified by comparing the surrounding words. The masks
guarantee at least one hit for every qualifying overlap, wherever its substitutions occur.

A size-capped Bloom filter drops non-matching corpus seeds during the scan. It has no false
negatives, so a benchmark that saturates the filter only increases the size of the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, shiftright, sort_array, struct

from aerolag.llm.arrays import matrix_to_binary, binary_to_matrix, lengths_to_offsets
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import DOC_KEY_COLUMNS, doc_key_exprs, select_id_and_text
from aerolag.llm.tasks import Batches, map_batches, map_slices
from aerolag.llm.words import WordSplitter, sequence_hashes
from aerolag.operators.lookup import fits_broadcast, lookup_join

MAX_FILTER_BITS = 1 << 28

_WORD_SPLITTER = WordSplitter((r"[\p{L}\p{M}\p{N}]",))
_FILTER_BITS_PER_SEED = 64
_FILTER_PROBES = 4


def _masked_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Words are case-insensitive runs of letters and digits. A benchmark item shorter than the window
    must appear in full. One mismatch is allowed if it has at least ``short_window`` words; below
    that, the remaining words could be a common phrase. Items shorter than every mask never match.
    In a mask, ``#`` marks a hashed position and ``-`` an ignored one.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "###-###", "###----###")
    short_window: int = 9

    def __post_init__(self) -> None:
        for width in range(min(self.short_window, self.window), self.window + 1):
            placements = [
                {start + position for position in _masked_positions(mask)}
                for mask in self.masks
                for start in range(width - len(mask) + 1)
            ]
            for substituted in combinations(range(width), self.allowed(width)):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    raise ValueError(
                        f"No mask finds {width} words with substitutions at {substituted}"
                    )

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in an overlap of ``width`` words."""
        if width >= self.window:
            return self.substitutions
        return min(self.substitutions, 1) if width >= self.short_window else 0

    @property
    def reach(self) -> int:
        """Maximum distance in words from the start of an overlap to a seed hit inside it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``overlaps`` for each row of ``docs``.

    ``benchmark`` has ``(item_id, text)`` rows. ``overlaps`` is a sorted array with one
    ``(item_id, first_word, end_word)`` per matched item, spanning from the start of the first overlap
    to the end of the last. Null and empty texts never match. Rows with a null or duplicate id are
    evaluated on their own text, and other columns are ignored.
    """
    annotated_df = _with_overlaps(select_id_and_text(docs), benchmark, rule)
    return annotated_df.selectExpr(
        "row.doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "coalesce(overlaps, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_overlaps`` flags as contaminated, preserving all columns."""
    return (
        _with_overlaps(docs, benchmark, rule).filter("overlaps IS NULL").select("row.*")
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = docs.sparkSession
    seed_columns = "seed long, position long, n_words long, context binary"
    with ScratchDir(spark, "benchmark-seeds") as scratch:
        items = select_id_and_text(benchmark, "item_id").distinct()
        item_seeds = scratch.store(
            map_slices(
                items,
                lambda batch: _extract_seeds(batch, rule),
                f"item_id long, {seed_columns}",
            )
        )
        bloom_broadcast = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        doc_seeds = map_slices(
            select_id_and_text(docs).select(*doc_key_exprs(), "text"),
            lambda batch: _extract_seeds(batch, rule, bloom_broadcast.value),
            f"place long, version int, {seed_columns}",
        )
        verified_hits = map_batches(
            _join_seeds(doc_seeds, item_seeds, scratch),
            lambda batches: _verify_hits(batches, rule),
            "place long, version int, item_id long, first_word long, end_word long",
        )
        overlaps_by_doc = (
            verified_hits.groupBy(*DOC_KEY_COLUMNS, "item_id")
            .agg(
                F.min("first_word").alias("first_word"),
                F.max("end_word").alias("end_word"),
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                sort_array(
                    collect_list(struct("item_id", "first_word", "end_word"))
                ).alias("overlaps")
            )
        )
        overlaps_df = materialize(overlaps_by_doc, "benchmark-overlaps")
    return lookup_join(
        docs.select(struct("*").alias("row"), *doc_key_exprs()),
        overlaps_df,
        DOC_KEY_COLUMNS,
    )


def _join_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Join corpus and benchmark seeds. If the benchmark is too large to broadcast, hot keys are spread across tasks."""
    corpus_df = doc_seeds.drop("n_words")
    benchmark_df = item_seeds.selectExpr(
        "seed", "item_id", "n_words AS item_words", "context AS item_context"
    )
    if fits_broadcast(benchmark_df):
        return lookup_join(corpus_df, benchmark_df, ["seed"], how="inner", small=True)
    # Hot key detection rescans the seeds, so materialize them to avoid hashing the corpus twice.
    return lookup_join(
        scratch.store(corpus_df), benchmark_df, ["seed"], how="inner", small=False
    )


def _extract_seeds(
    batch: pa.RecordBatch, rule: OverlapRule, bloom_filter: np.ndarray | None = None
) -> pa.RecordBatch:
    """Return each text's seeds with their zero-padded context word hashes, applying ``bloom_filter`` if given."""
    words = _WORD_SPLITTER.split(batch["text"])
    offsets = lengths_to_offsets(words.counts)
    seeds, starts = [], []
    for mask in rule.masks:
        hashes = sequence_hashes(
            words.hashes, _masked_positions(mask), max(offsets[-1] - len(mask) + 1, 0)
        )
        indices = (
            np.arange(len(hashes))
            if bloom_filter is None
            else _probe_bloom_filter(hashes, bloom_filter)
        )
        indices = indices[
            indices + len(mask) <= offsets[np.searchsorted(offsets, indices, "right")]
        ]
        seeds.append(hashes[indices])
        starts.append(indices)

    starts = np.concatenate(starts)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    context_indices = starts[:, None] + np.arange(-rule.reach, rule.window)
    in_bounds = (context_indices >= offsets[row_indices, None]) & (
        context_indices < offsets[row_indices + 1, None]
    )
    ids = batch.drop_columns("text").take(row_indices)
    return pa.record_batch(
        dict(zip(ids.schema.names, ids.columns))
        | {
            "seed": np.concatenate(seeds).view(np.int64),
            "position": starts - offsets[row_indices],
            "n_words": words.counts[row_indices],
            "context": matrix_to_binary(
                (words.hashes.take(context_indices, mode="clip") | 1) * in_bounds
            ),
        }
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    bit_mask = n_bits - 1
    probe_exprs = (
        f"((seed & {bit_mask}) + {i} * (shiftright(seed, 32) & {bit_mask})) & {bit_mask}"
        for i in range(_FILTER_PROBES)
    )
    cells = (
        seeds.selectExpr(f"explode(array({', '.join(probe_exprs)})) AS bit")
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the filter. Each probe skips hashes already rejected."""
    bit_mask = 64 * len(bloom_filter) - 1
    seeds = hashes.view(np.int64)
    indices = np.arange(len(hashes))
    bits = seeds & bit_mask
    for _ in range(_FILTER_PROBES):
        passed = np.flatnonzero(bloom_filter.take(bits >> 6) >> (bits & 63) & 1 == 1)
        seeds, indices = seeds[passed], indices[passed]
        bits = (bits[passed] + (seeds >> 32)) & bit_mask
    return indices


def _verify_hits(batches: Batches, rule: OverlapRule) -> Batches:
    """Slide a window over each hit's context and yield the word span covered by the matching windows."""
    max_mismatches = np.array([rule.allowed(width) for width in range(rule.window + 1)])
    for hits in filter(len, batches):
        doc_context, item_context = (
            binary_to_matrix(hits[name], np.uint64)
            for name in ("context", "item_context")
        )
        widths = np.minimum(hits["item_words"].to_numpy(), rule.window)
        mismatches = np.where(
            (doc_context == 0) | (item_context == 0),
            rule.window,
            doc_context != item_context,
        )
        prefix_sums = np.pad(mismatches.cumsum(axis=1), ((0, 0), (1, 0)))
        shifts = np.arange(rule.reach + 1)
        window_mismatches = (
            np.take_along_axis(prefix_sums, shifts + widths[:, None], axis=1)
            - prefix_sums[:, shifts]
        )
        matches = window_mismatches <= max_mismatches[widths, None]
        position = hits["position"].to_numpy()
        span = {
            "first_word": position - rule.reach + matches.argmax(axis=1),
            "end_word": position - matches[:, ::-1].argmax(axis=1) + widths,
        }
        ids = {name: hits[name] for name in (*DOC_KEY_COLUMNS, "item_id")}
        yield pa.record_batch(ids | span).filter(pa.array(matches.any(axis=1)))
