"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from aerolag.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, parent_indices

# All letters, marks and digits are in the first four Unicode planes.
_N_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. ``starts``, ``ends`` and ``text_starts`` are offsets into ``characters``."""

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit polynomial hash of each word, computed from a single prefix sum over all characters."""
        size = len(self.characters)
        powers, inverse_powers = _hash_base_powers(size.bit_length())
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(self.characters + 1, powers[:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64(
            (prefix_sums.take(self.ends) - prefix_sums.take(self.starts))
            * inverse_powers.take(self.starts)
        )


@dataclass(frozen=True)
class WordSplitter:
    """Split texts into words, defined as maximal runs of characters from the same character class.

    ``kinds`` lists the regex character classes. The first matching class takes precedence, and none
    may match a space. Characters that match no class are separators. Characters that match ``lowered``
    are lowercased.
    """

    kinds: tuple[str, ...]
    lowered: str = r"[\p{Lu}\p{Lt}]"

    def split(self, texts: pa.Array) -> WordBatch:
        kind_table, lowercase_table = _build_lookup_tables(self)
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            f" {' '.join(decoded)} ".encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        text_starts = lengths_to_offsets([len(text) + 1 for text in decoded]) + 1

        kinds = kind_table.take(code_points, mode="clip")
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        word_runs = np.flatnonzero(kinds.take(boundaries) >= 0)
        starts = boundaries.take(word_runs)
        ends = boundaries.take(word_runs + 1)
        counts = np.diff(np.searchsorted(starts, text_starts))
        characters = lowercase_table.take(code_points)
        return WordBatch(
            characters, text_starts[:-1], starts, ends, kinds.take(starts), counts
        )


def sequence_hashes(
    hashes: np.ndarray, offsets: Iterable[int], count: int
) -> np.ndarray:
    """Combine the word hashes at the given relative ``offsets`` for each of the first ``count`` positions."""
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + count] * _position_multiplier(offset)
    return combined


@functools.cache
def _position_multiplier(place: int) -> np.uint64:
    return mix64(np.array([place + 1], np.uint64))[0] | np.uint64(1)


@functools.cache
def _build_lookup_tables(splitter: WordSplitter) -> tuple[np.ndarray, np.ndarray]:
    """Build tables that map each code point to its character class index (-1 if none) and its lowercase form."""
    lowercase_table = np.arange(0x110000, dtype=np.uint32)
    alphabet = (
        lowercase_table[:_N_CODE_POINTS].tobytes().decode("utf-32-le", "surrogatepass")
    )
    kind_table = np.full(_N_CODE_POINTS, -1, np.int8)
    for kind, pattern in reversed(list(enumerate(splitter.kinds))):
        for match in regex.finditer(f"{pattern}+", alphabet, flags=regex.V1):
            kind_table[match.start() : match.end()] = kind
    for letter in regex.findall(splitter.lowered, alphabet):
        lowercase_table[ord(letter)] = ord(letter.lower()[0])
    return kind_table, lowercase_table


@functools.lru_cache(maxsize=2)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64)
    return tuple(np.full(1 << bits, base, np.uint64).cumprod() for base in bases)
