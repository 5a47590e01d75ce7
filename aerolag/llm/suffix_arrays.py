"""Suffix array, longest common prefix (LCP) and longest previous factor (LPF) for a bounded set of short byte strings.

The LPF step follows Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and
Applications" (2008): among the suffixes that start earlier, the longest match is the nearest
predecessor or successor in suffix array order.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aerolag.llm.arrays import concat_ranges

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF


def longest_previous_factors(
    data: np.ndarray, offsets: np.ndarray, n_suffixes: np.ndarray
) -> np.ndarray:
    """Return the length of each suffix's longest match with an earlier suffix.

    Only the first ``n_suffixes`` suffixes of each string are considered. ``data`` holds the strings
    concatenated in order and delimited by ``offsets``. Matches never extend past the end of a string.
    """
    lengths = np.diff(offsets)
    width = int(lengths.max()) + 1
    padded = np.full((len(lengths), width + int(n_suffixes.max())), _PADDING, np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    starts = concat_ranges(np.arange(len(lengths)) * padded.shape[1], n_suffixes)
    suffixes = sliding_window_view(padded.ravel(), width)[starts]

    suffix_array = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")
    suffixes = suffixes.take(suffix_array, axis=0)
    suffix_lengths = -concat_ranges(-lengths, n_suffixes)[suffix_array]
    is_mismatch = suffixes[1:] != suffixes[:-1]
    is_mismatch[:, -1] = True
    lcp = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )

    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    lpf = np.empty_like(suffix_array)
    lpf[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return lpf


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position, using pointer jumping."""
    match_lengths = np.concatenate(([0], lcp))
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(match_lengths)
    while len(active):
        targets = pointers[active]
        is_unresolved = (positions[targets] > positions[active]) & (
            match_lengths[active] > 0
        )
        active = active[is_unresolved]
        targets = targets[is_unresolved]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointers[active] = pointers[targets]
    return match_lengths
