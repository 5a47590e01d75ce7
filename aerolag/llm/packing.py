"""Bin packing of document pieces into as few training sequences as possible, without splitting any piece.

Pieces are hash-partitioned into groups of bounded size. Each group then has the corpus's length
distribution, so packing the groups independently adds less than one sequence per several thousand.
Only lengths are sent to the solver; token ids and other columns are joined to the placements afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from aerolag.errors import InputError
from aerolag.llm.arrays import lengths_to_offsets, parent_indices
from aerolag.llm.bin_completion import pack_lengths
from aerolag.llm.scratch import materialize
from aerolag.llm.tasks import Batches, map_groups, run_bounds
from aerolag.operators.lookup import disable_broadcast


@dataclass(frozen=True)
class SearchBudget:
    """Limits on the search for fewer sequences. Any budget packs every piece, at least as well as best fit."""

    group_pieces: int = 16_384
    steps_per_piece: int = 30
    min_steps: int = 100_000
    steps_per_bin: int = 2_000


def pack_pieces(
    pieces: DataFrame, capacity: int, budget: SearchBudget = SearchBudget()
) -> DataFrame:
    """Assign each row the ``sequence_id`` and ``offset`` at which its ``length`` tokens are placed.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Duplicate rows are each
    packed, and pieces of equal length are interchangeable. A length that is null or not between 1
    and ``capacity`` raises ``InputError``. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all others pass through.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    numbered = materialize(
        rows.withColumn("number", monotonically_increasing_id()), "pieces"
    )
    n_pieces, n_valid = numbered.selectExpr(
        "count(*)", f"count_if(row.length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise InputError(
            f"{n_pieces - n_valid} piece(s) have no length between 1 and {capacity}"
        )
    n_groups = max(1, math.ceil(n_pieces / budget.group_pieces))

    def pack_groups(batch: pa.RecordBatch) -> Batches:
        for start, end in pairwise(run_bounds(batch["group"].to_numpy())):
            yield _pack_group(batch[start:end], n_groups, capacity, budget)

    grouped_lengths = numbered.selectExpr(
        "number", "row.length", f"pmod(xxhash64(number), {n_groups}) AS group"
    )
    placements = map_groups(
        grouped_lengths,
        "group",
        pack_groups,
        "number long, sequence_id long, offset long",
    )
    return numbered.join(disable_broadcast(placements), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` per ``sequence_id``, and collect their ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_group(
    group: pa.RecordBatch, n_groups: int, capacity: int, budget: SearchBudget
) -> pa.RecordBatch:
    """Pack one group. The result is independent of row order, so task retries are deterministic."""
    group = group.sort_by([("length", "ascending"), ("number", "ascending")])
    max_steps = max(budget.min_steps, budget.steps_per_piece * len(group))
    bins = pack_lengths(
        group["length"].to_pylist(), capacity, max_steps, budget.steps_per_bin
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    pieces_per_bin = list(map(len, bins))
    bin_indices = parent_indices(pieces_per_bin)
    starts = lengths_to_offsets(lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(pieces_per_bin)[bin_indices]]
    length_order = np.argsort(lengths, kind="stable")
    sequence_ids = bin_indices[length_order] * n_groups + group["group"][0].as_py()
    return pa.record_batch(
        {
            "number": group["number"],
            "sequence_id": sequence_ids,
            "offset": offsets[length_order],
        }
    )
