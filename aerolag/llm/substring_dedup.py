"""Exact substring deduplication using longest previous factor (LPF) arrays, keeping the first occurrence.

A *window* is the ``min_bytes``-byte substring starting at a position. It is a duplicate if the LPF at
that position is at least ``min_bytes``. A single suffix array would be many times the size of the
corpus, so it is built in partitions, without losing any matches:

1. A window's *anchor* (its minimizer) is the minimum hash of its shorter substrings. Equal windows have
   equal anchors and adjacent windows usually share one, so each text splits into runs of windows with
   the same anchor.
2. A run whose anchor is unique in the corpus has no duplicates. The other runs are extracted as *pieces*.
   Identical pieces are deduplicated before sorting, since all their suffixes would compare equal.
3. A skewed anchor with too many pieces is split using longer anchors, up to the full window length.
4. The suffixes of all pieces with the same anchor are sorted together to compute the LPF array.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    struct,
)

from aerolag.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_binary_buffers,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.suffix_arrays import longest_previous_factors
from aerolag.llm.tables import DOC_KEY_COLUMNS, doc_key_exprs, select_id_and_text
from aerolag.llm.tasks import Batches, map_groups, map_slices, run_bounds
from aerolag.operators.lookup import lookup_join, disable_broadcast

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_RUN_SCHEMA = "place long, version int, start int, n_windows int"
_PIECES_PER_SORT = 128
_SLICE_BYTES = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    max_anchor_pieces: int = 2048,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes, keeping the first occurrence of each.

    Returns one row per input row with ``doc_id``, the original UTF-8 size ``n_bytes``, the removed
    ``spans`` as ``(start, end)``, and the remaining bytes in ``kept``.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier, either in
    a document with a smaller ID or in the same document. Matches never cross document boundaries, may
    overlap, and are evaluated against the original input. A span can end in the middle of a character,
    so ``kept`` is binary. With ``whole_characters``, a character is removed only if all its bytes are,
    so ``kept`` can be cast to a string.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as one
    document and get the same result; different texts with the same ID are ordered by hash. Other columns
    are ignored. ``max_anchor_pieces`` limits how much is sorted at once and does not affect the result.
    """
    texts = select_id_and_text(docs).select(
        "doc_id", *doc_key_exprs(), col("text").cast("binary")
    )
    with ScratchDir(docs.sparkSession, "substring-dedup") as scratch:
        candidates = _find_runs_with_shared_anchors(texts, min_bytes, scratch)
        pieces = texts.join(disable_broadcast(candidates), DOC_KEY_COLUMNS).selectExpr(
            *DOC_KEY_COLUMNS, "text", "inline(runs)"
        )
        pieces = pieces.withColumn(
            "text", expr(f"substring(text, start + 1, n_windows + {min_bytes - 1})")
        )
        pieces = _split_oversized_groups(
            scratch.store(pieces), min_bytes, max_anchor_pieces, scratch
        )
        first_occurrences = map_groups(
            pieces,
            "anchor",
            lambda batch: _find_first_occurrences(batch, min_bytes),
            _RUN_SCHEMA,
        )
        first_occurrences = first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_list(struct("start", "n_windows")).alias("firsts")
        )
        candidates = candidates.select(
            *DOC_KEY_COLUMNS,
            arrays_zip("runs.start", "runs.n_windows").alias("suspects"),
        )
        runs_by_doc = materialize(
            candidates.join(first_occurrences, DOC_KEY_COLUMNS, "left"),
            "repeated-windows",
        )
    return map_slices(
        texts.join(disable_broadcast(runs_by_doc), DOC_KEY_COLUMNS, "left").drop(
            *DOC_KEY_COLUMNS
        ),
        lambda batch: _remove_repeated_spans(batch, min_bytes, whole_characters),
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    return sorted({max(1, min_bytes * percent // 100) for percent in (32, 64, 88, 100)})


def _find_runs_with_shared_anchors(
    texts: DataFrame, min_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return each document's candidate ``runs``: those whose anchor is not unique and so may contain duplicates."""
    full_texts = texts.select(*DOC_KEY_COLUMNS, lit(0).alias("start"), "text")
    with ScratchDir(texts.sparkSession, "anchors") as anchor_scratch:
        runs = anchor_scratch.store(
            _split_into_runs(
                full_texts, min_bytes, _anchor_lengths(min_bytes)[0], with_text=False
            )
        )
        shared_anchors = anchor_scratch.store(
            runs.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        runs_by_doc = runs.join(
            disable_broadcast(shared_anchors), "anchor", "left_semi"
        ).groupBy(*DOC_KEY_COLUMNS)
        return scratch.store(
            runs_by_doc.agg(
                collect_set(struct("start", "n_windows", "anchor")).alias("runs")
            )
        )


def _split_oversized_groups(
    pieces: DataFrame, min_bytes: int, max_pieces: int, scratch: ScratchDir
) -> DataFrame:
    """Deduplicate pieces and split skewed groups using longer anchors until none has more than ``max_pieces``."""

    def deduplicate_pieces(df: DataFrame) -> DataFrame:
        first_occurrences = df.groupBy("anchor", "text").agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("first")
        )
        return scratch.store(first_occurrences.select("anchor", "text", "first.*"))

    unskewed_dfs = []
    pieces = deduplicate_pieces(pieces)
    for anchor_bytes in _anchor_lengths(min_bytes)[1:]:
        hot_anchors = scratch.store(
            pieces.groupBy("anchor").count().filter(f"count > {max_pieces}")
        )
        if hot_anchors.isEmpty():
            break
        flagged = lookup_join(pieces, hot_anchors, ["anchor"])
        unskewed_dfs.append(flagged.filter("count IS NULL").drop("count"))
        skewed = flagged.filter("count IS NOT NULL").repartition(*_POSITION_COLUMNS)
        pieces = deduplicate_pieces(
            _split_into_runs(skewed, min_bytes, anchor_bytes, with_text=True)
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _split_into_runs(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, with_text: bool
) -> DataFrame:
    schema = f"{_RUN_SCHEMA}, anchor long{', text binary' if with_text else ''}"
    return map_slices(
        texts,
        lambda batch: _compute_anchor_runs(batch, min_bytes, anchor_bytes, with_text),
        schema,
        _SLICE_BYTES,
    )


def _compute_anchor_runs(
    batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int, with_text: bool
) -> pa.RecordBatch:
    """Split each text into runs of windows with the same anchor. ``start`` is the text's offset in its document.

    A run also ends wherever an occurrence of its anchor enters or leaves the window. Each window in a
    run therefore contains the anchor at a different offset, so no two of them are equal.
    """
    data, offsets = get_binary_buffers(batch["text"])
    hashes = _substring_hashes(
        np.concatenate((data, np.zeros(min_bytes, np.uint8))), anchor_bytes
    )
    anchors = _sliding_minimum(hashes, min_bytes - anchor_bytes + 1)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])

    is_boundary = np.ones(len(anchors), bool)
    is_boundary[1:] = (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    is_boundary[1:] |= anchors[1:] == hashes[min_bytes - anchor_bytes + 1 :]
    is_boundary[offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_run = bounds[:-1] < window_ends[row_indices]
    starts, n_windows, row_indices = (
        bounds[:-1][is_run],
        np.diff(bounds)[is_run],
        row_indices[is_run],
    )

    columns = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS} | {
        "start": (
            starts - offsets[row_indices] + batch["start"].to_numpy()[row_indices]
        ).astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
        "anchor": mix64(anchors[starts]).view(np.int64),
    }
    if with_text:
        lengths = n_windows + min_bytes - 1
        columns["text"] = binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
    return pa.record_batch(columns)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position by combining hashes of shorter substrings (doubling)."""
    if length >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_GAMMA
        hashed_length = 8
    else:
        hashes, hashed_length = data * GOLDEN_GAMMA, 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        ) * GOLDEN_GAMMA
        hashed_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_first_occurrences(batch: pa.RecordBatch, min_bytes: int) -> Batches:
    """Yield the runs of first occurrences: windows whose longest previous factor is shorter than ``min_bytes``."""
    group_bounds = run_bounds(batch["anchor"].to_numpy())
    results = []
    for start, end in pairwise(
        group_bounds[run_bounds(group_bounds[:-1] // _PIECES_PER_SORT)]
    ):
        pieces = batch[start:end].sort_by(
            [(name, "ascending") for name in _POSITION_COLUMNS]
        )
        data, offsets = get_binary_buffers(pieces["text"])
        n_windows = np.diff(offsets) - min_bytes + 1
        is_first = longest_previous_factors(data, offsets, n_windows) < min_bytes
        piece_indices = parent_indices(n_windows)
        runs = run_bounds(2 * piece_indices + is_first)
        starts, lengths = (
            runs[:-1][is_first[runs[:-1]]],
            np.diff(runs)[is_first[runs[:-1]]],
        )
        positions = concat_ranges(pieces["start"].to_numpy(), n_windows)[starts]
        columns = {
            name: pieces[name].take(piece_indices[starts]) for name in DOC_KEY_COLUMNS
        }
        columns |= {
            "start": positions.astype(np.int32),
            "n_windows": lengths.astype(np.int32),
        }
        results.append(pa.record_batch(columns))
    yield pa.concat_batches(results)


def _remove_repeated_spans(
    batch: pa.RecordBatch, min_bytes: int, whole_characters: bool
) -> pa.RecordBatch:
    """Remove the bytes covered by candidate windows (``suspects``) that are not first occurrences (``firsts``)."""
    data, offsets = get_binary_buffers(batch["text"])
    is_duplicate = np.zeros(len(data), bool)
    for name, flag in (("suspects", True), ("firsts", False)):
        starts, n_windows = (
            field.to_numpy() for field in batch[name].flatten().flatten()
        )
        text_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(batch[name]).fill_null(0).to_numpy()
        )
        is_duplicate[concat_ranges(text_offsets + starts, n_windows)] = flag

    window_starts = np.flatnonzero(is_duplicate)
    row_indices = np.searchsorted(offsets, window_starts, "right") - 1
    bounds = run_bounds(
        row_indices + np.cumsum(np.diff(window_starts, prepend=0) > min_bytes)
    )
    starts, ends, row_indices = (
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1] + min_bytes,
        row_indices[bounds[:-1]],
    )
    if whole_characters:
        starts, ends = _align_to_utf8_boundaries(data, starts, ends)
        starts, ends, row_indices = [
            values[starts < ends] for values in (starts, ends, row_indices)
        ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    output_lengths = np.diff(offsets) - np.bincount(
        row_indices, ends - starts, len(batch)
    ).astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": list_array(spans, np.bincount(row_indices, minlength=len(batch))),
            "kept": binary_array(
                np.delete(data, concat_ranges(starts, ends - starts)),
                lengths_to_offsets(output_lengths),
            ),
        }
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink each span to UTF-8 character boundaries, skipping up to three continuation bytes at each end."""
    is_continuation = np.append((data & 0xC0) == 0x80, False)
    for _ in range(3):
        is_nonempty = starts < ends
        starts = starts + (is_continuation[starts] & is_nonempty)
        ends = ends - (is_continuation[ends] & is_nonempty)
    return starts, ends
