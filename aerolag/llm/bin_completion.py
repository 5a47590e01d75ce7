"""Bin packing for a bounded group of lengths, using the bin completion algorithm.

The method is from Korf, "A New Algorithm for Optimal Bin Packing" (AAAI 2002). Best-fit decreasing
gives the initial incumbent. The branch-and-bound search then fills one bin at a time, starting from the
largest remaining item. It branches only on undominated completions and prunes a branch once its wasted
capacity rules out improving on the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def pack_lengths(
    lengths: Sequence[int], capacity: int, max_steps: int, steps_per_bin: int
) -> list[Bin]:
    """Pack positive ``lengths`` into bins: never worse than best-fit decreasing, and optimal if no limit is reached.

    A step evaluates one subset. The search is limited to about ``max_steps`` in total and ``steps_per_bin``
    per bin. If it stops early, the result still contains every item.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    total_length = sum(lengths)
    min_bins = lower_bound(lengths, capacity)
    remaining, bins, total_waste = _RemainingItems(lengths), [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_length - total_waste

    def branch() -> Iterator[Bin]:
        return remaining.completions(capacity, get_waste_budget(), steps_per_bin)

    branches = [branch()]
    while branches and len(incumbent) > min_bins and remaining.steps < max_steps:
        if len(bins) == len(branches):
            total_waste -= capacity - sum(bins.pop())
        next_bin = next(branches[-1], None)
        if next_bin is None:
            branches.pop()
            continue
        bins.append(next_bin)
        total_waste += capacity - sum(next_bin)
        if get_waste_budget() >= 0:
            if remaining.lengths:
                branches.append(branch())
            else:
                incumbent = list(bins)
    return incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_pos = bisect_left(open_bins, (length, 0))
        if best_fit_pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit_pos)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return list(map(tuple, bins))


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, from the total length plus unavoidable waste.

    Waste is the free space next to large items that small items could not fill even if they were split.
    """
    sorted_lengths = sorted(lengths)
    total_waste = small_item_total = n_fitting = 0
    for large_item in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - large_item
        while sorted_lengths[n_fitting] <= free_space:
            small_item_total += sorted_lengths[n_fitting]
            n_fitting += 1
        total_waste += max(free_space - small_item_total, 0)
        small_item_total = max(small_item_total - free_space, 0)
    return -(-(sum(sorted_lengths) + total_waste) // capacity)


class _RemainingItems:
    """Multiset of unpacked items: their distinct ``lengths`` in ascending order and the count of each."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.steps = 0

    def completions(
        self, capacity: int, max_waste: int, max_steps: int
    ) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item, fullest first.

        The items of a yielded bin stay removed from the multiset until the generator resumes.
        """
        largest = (self.lengths[-1],)
        self._take(largest)
        for waste, completion in self._fullest_first(
            capacity - largest[0], max_waste, max_steps
        ):
            self._take(completion)
            if not self._is_dominated(completion, waste):
                yield largest + completion
            self._put_back(completion)
        self._put_back(largest)

    def _fullest_first(
        self, free_space: int, max_waste: int, max_steps: int
    ) -> Iterator[tuple[int, Bin]]:
        inexact_fits = []
        for waste, completion in islice(
            self._subsets(free_space, free_space), max_steps
        ):
            self.steps += 1
            if not waste:
                yield waste, completion
            elif waste <= max_waste:
                inexact_fits.append((waste, completion))
        yield from sorted(inexact_fits, key=lambda fit: fit[0])

    def _subsets(self, free_space: int, max_length: int) -> Iterator[tuple[int, Bin]]:
        """Yield ``(waste, items)`` for each multiset of items up to ``max_length`` that fits, larger items first."""
        for index in reversed(
            range(bisect_right(self.lengths, min(free_space, max_length)))
        ):
            length = self.lengths[index]
            for copies in range(min(self.counts[length], free_space // length), 0, -1):
                for waste, rest in self._subsets(
                    free_space - copies * length, length - 1
                ):
                    yield waste, (length,) * copies + rest
        yield free_space, ()

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether a remaining item could be added, or replace one or more smaller items, and still fit."""
        if self._has_between(1, waste) or any(
            self._has_between(item + 1, item + waste) for item in set(completion)
        ):
            return True
        subset_sums, multi_item_sums = set(), set()
        for item in completion:
            new_sums = {subtotal + item for subtotal in subset_sums} - multi_item_sums
            self.steps += len(subset_sums) // 16
            if any(
                self._has_between(subtotal, subtotal + waste) for subtotal in new_sums
            ):
                return True
            multi_item_sums |= new_sums
            subset_sums |= new_sums | {item}
        return False

    def _has_between(self, low: int, high: int) -> bool:
        index = bisect_left(self.lengths, low)
        return index < len(self.lengths) and self.lengths[index] <= high

    def _take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def _put_back(self, items: Bin) -> None:
        for length in items:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += 1
