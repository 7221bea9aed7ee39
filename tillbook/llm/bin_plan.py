"""Bin packing over a histogram of item lengths.

Items of equal length are interchangeable, so the plan is built from their counts and identical bins
are filled in bulk. Its size and cost depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """``count`` identical bins, each with ``room`` free space and ``runs`` of (length, count)."""

    room: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins provably in an optimal packing, then pack the rest with best-fit decreasing."""
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return the bins fixed by the Martello-Toth reduction and the remaining item counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in the space of a
    distinct item of A. If a set containing an item dominates all others containing it, some optimal
    packing uses that set as a bin. Sets of up to three items are tried, longest item first
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    Removing items only removes alternatives, so a dominant set is repeated until its items run out.
    """
    pool, fixed_bins = _ItemPool(counts), []
    for length in sorted(counts, reverse=True):
        while pool.counts[length]:
            pool.add(length, -1)
            dominant_items = _find_dominant_items(pool, capacity - length)
            pool.add(length, 1)
            if dominant_items is None:
                break
            bin_items = Counter([length, *dominant_items])
            num_bins = min(
                pool.counts[item] // per_bin for item, per_bin in bin_items.items()
            )
            for item, per_bin in bin_items.items():
                pool.add(item, -per_bin * num_bins)
            fixed_bins.append(
                BinGroup(
                    capacity - length - sum(dominant_items),
                    tuple(bin_items.items()),
                    num_bins,
                )
            )
    return fixed_bins, dict(+pool.counts)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin that can hold it.

    The chosen bin remains the best fit for further items of the same length as long as they fit.
    """
    bins: list[BinGroup] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=lambda group: group.room)
            free_space, runs, num_bins = (
                bins.pop(index)
                if index < len(bins)
                else BinGroup(capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bins,
                BinGroup(
                    free_space - per_bin * length,
                    (*runs, (length, per_bin)),
                    num_filled,
                ),
            )
            if runs and num_filled < num_bins:
                insort(bins, BinGroup(free_space, runs, num_bins - num_filled))
            remaining -= per_bin * num_filled
    return bins


class _ItemPool:
    """Multiset of unassigned items: counts by length and a sorted list of available lengths."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def add(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def ascending(self, above: int = 0) -> Iterator[int]:
        """Yield the length of every item longer than ``above``, in ascending order."""
        longer = islice(self.lengths, bisect_right(self.lengths, above), None)
        return chain.from_iterable(
            repeat(length, self.counts[length]) for length in longer
        )

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0


def _find_dominant_items(pool: _ItemPool, free_space: int) -> tuple[int, ...] | None:
    """Return up to two items that provably dominate all sets fitting in ``free_space``, or None."""
    best_single = pool.longest(free_space)
    if not best_single:
        return ()
    if best_single == free_space:
        return (best_single,)
    shortest = list(islice(pool.ascending(), 3))
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None

    pairs = [
        (longer, shorter)
        for shorter in pool.lengths[: bisect_right(pool.lengths, free_space // 2)]
        if (longer := pool.longest(free_space - shorter)) > shorter
        or pool.counts[shorter] > 1
    ]
    longer, shorter = max(pairs, key=lambda pair: (sum(pair), pair), default=(0, 0))
    if best_single >= longer + shorter:
        return (best_single,)
    alternative_pair = list(islice(pool.ascending(above=shorter), 2))
    if longer == best_single and (
        len(alternative_pair) < 2 or sum(alternative_pair) > free_space
    ):
        return (longer, shorter)
    return None
