"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

from __future__ import annotations

import functools
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerolag.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from aerolag.llm.tables import select_id_and_text
from aerolag.llm.tasks import map_slices

TOKEN_DTYPE = np.dtype("<u4")

# Keeps the cache plus one slice's new words below the size at which Arrow's hash table grows by 4x.
MAX_CACHED_WORDS = 850_000

_SLICE_BYTES = 5 << 20
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = " One,  two's\n\n3rd\t(four) "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``max_tokens`` tokens.

    Returns one row per piece with ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in
    the document, ``length``, and ``ids`` encoded as little-endian unsigned 32-bit integers.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Documents
    longer than ``max_tokens`` are split into full-length pieces and a remainder. Each row is treated as
    a document even if its ID is null or duplicated, and other columns are ignored. The tokenizer file
    is read on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _get_encoder(tokenizer_broadcast.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_tokens)
        row_indices = parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * max_tokens, max_tokens
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )

    return map_slices(
        select_id_and_text(docs),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word if the tokenizer treats whitespace only as a separator."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._drops_white_space:
            ids = [
                np.array(self._ids(text), TOKEN_DTYPE) for text in _decode_utf8(texts)
            ]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        data, word_offsets = get_binary_buffers(self._look_up(words.flatten()))
        return (
            data.view(TOKEN_DTYPE),
            word_offsets[words.offsets.to_numpy()] // TOKEN_DTYPE.itemsize,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding only the cache misses.

        Dictionary encoding assigns indices in order of first appearance, so cached words keep their
        indices and new words follow them.
        """
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_word_batches = batched(
            _decode_utf8(encoded.dictionary[n_cached:]), _WORDS_PER_CALL
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, new_word_batches)]
        )
        cache_size = (
            MAX_CACHED_WORDS // 2 if len(word_ids) > MAX_CACHED_WORDS else len(word_ids)
        )
        self._words, self._word_ids = (
            encoded.dictionary[:cache_size],
            word_ids[:cache_size],
        )
        return word_ids.take(encoded.indices[n_cached:])

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return binary_array(
            np.array(encoding.ids, TOKEN_DTYPE), lengths_to_offsets(lengths)
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
