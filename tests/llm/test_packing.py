import functools
import math
import zlib
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolag.errors import InputError
from aerolag.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from aerolag.llm.packing import SearchBudget, assemble_sequences, pack_pieces
from aerolag.llm.queries import TOKENIZER_FILENAME, pack_documents, build_packing_plan
from aerolag.llm.tokenizing import (
    TOKEN_DTYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import documents, generate_text, read_texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 2024!",
    "ΟΔΟΣ é ́x",
    "a\x1fb\xa0c d\0",
    "a<|endoftext|>b",
    "中文" * 40,
]


def compute_min_bin_count(lengths: list[int], capacity: int) -> int:
    @functools.cache
    def solve(index: int, loads: tuple[int, ...]) -> int:
        if index == len(lengths):
            return len(loads)
        options = [
            (*loads[:i], load + lengths[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            solve(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return solve(0, ())


def compute_expected_chunks(rows, vocabulary: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for index, chunk in enumerate(
            np.split(token_ids, range(max_tokens, len(token_ids), max_tokens))
        ):
            chunks.append(
                (doc_id, index, index * max_tokens, len(chunk), chunk.tobytes())
            )
    return chunks


def assert_contiguous_packing(packed, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= capacity


@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_bin_completion_is_optimal(lengths):
    bins = pack_lengths(lengths, 30, 10**6, 10**6)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(items) <= 30 for items in bins
    )
    assert lower_bound(lengths, 30) <= len(bins) == compute_min_bin_count(lengths, 30)


def test_search_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    lengths = [51, 27, 26, 23, 23] * 60
    assert len(pack_lengths(lengths, 100, 10**5, 100)) == 90
    assert (
        len(pack_lengths(lengths, 100, 5, 100))
        == len(best_fit_decreasing(lengths, 100))
        == 110
    )


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_sequences_match_tokenizer_ids_for_edge_case_and_duplicate_rows(
    spark, vocabulary
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 3_000)),
        (None, "no id"),
        *[(21, "again")] * 90,
    ]
    chunks = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(vocabulary), 64, end_id=1
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'mine' AS number"), 64, SearchBudget(group_pieces=50)
    )
    packed_pdf = packed.toPandas()
    assert sorted(
        map(tuple, packed.select(chunks.columns).collect()), key=repr
    ) == sorted(compute_expected_chunks(rows, vocabulary, 64), key=repr)
    assert_contiguous_packing(packed_pdf, 64)
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_pdf.itertuples()
    )
    assert set(packed_pdf.number) == {"mine"}


def test_packs_corpus_into_minimum_number_of_sequences(spark, medium_dir):
    packed = (
        pack_documents(spark, medium_dir).toPandas().sort_values(["doc_id", "piece"])
    )
    expected = compute_expected_chunks(
        sorted(read_texts(medium_dir)), TOKENIZER_FILENAME, 4096
    )
    assert packed.iloc[:, :5].values.tolist() == [
        [*chunk[:4], zlib.crc32(chunk[4])] for chunk in expected
    ]
    assert_contiguous_packing(packed, 4096)
    assert packed.sequence_id.nunique() == math.ceil(packed.length.sum() / 4096)


def test_empty_input_returns_empty_plan(spark):
    assert build_packing_plan(documents(spark, [])).isEmpty()


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(InputError, match="3 piece"):
        pack_pieces(spark.sql("SELECT explode(array(0, 8, 9, NULL)) AS length"), 8)
