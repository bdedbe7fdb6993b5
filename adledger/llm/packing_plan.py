"""Computes a bin-packing plan from a histogram of piece lengths.

Pieces of the same length are interchangeable, so each pattern is repeated until its pieces run
out. The plan's size and cost therefore depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: Counter
    copies: int


class SubsetSumIndex:
    """Index of the available pieces and the sums reachable with up to three of them.

    `ways[k][total]` counts the combinations of k available pieces that add up to `total`. The
    table is indexed directly by sum, so checking a gap takes constant time, and the search for
    the actual pieces runs only on a hit.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.available = [0] * (capacity + 1)
        self.ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in length_counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add `delta` pieces of the given length, or remove pieces if `delta` is negative."""
        old_count = min(self.available[length], _MAX_COMBINATION_SIZE)
        self.available[length] += delta
        new_count = min(self.available[length], _MAX_COMBINATION_SIZE)
        if new_count != old_count:
            self._combine(
                length, old_count, range(1, _MAX_COMBINATION_SIZE + 1), np.subtract
            )
            self._combine(
                length, new_count, range(_MAX_COMBINATION_SIZE, 0, -1), np.add
            )

    def _combine(self, length: int, max_count: int, sizes: range, op: np.ufunc) -> None:
        """Add or remove the combinations that use this length up to `max_count` times."""
        for size in sizes:
            for count in range(1, min(max_count, size) + 1):
                totals = self.ways[size, count * length :]
                op(totals, self.ways[size - count, : len(totals)], out=totals)

    def longest(self, max_length: int) -> int | None:
        """Return the longest available length up to `max_length`, or None if there is none."""
        lengths = np.flatnonzero(self.ways[1, : max_length + 1])
        return int(lengths[-1]) if len(lengths) else None

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest pieces (at most three) that fill `gap` exactly, or None."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._take(int(sizes[0]), gap) if len(sizes) else None

    def _take(self, size: int, total: int) -> list[int]:
        """Remove and return the most balanced combination, saving short pieces for gaps that need them."""
        if not size:
            return []
        candidate_lengths = np.arange(total // size, 0, -1)
        is_feasible = (self.ways[1, candidate_lengths] > 0) & (
            self.ways[size - 1, total - candidate_lengths] > 0
        )
        for length in candidate_lengths[is_feasible].tolist():
            self.change(length, -1)
            if self.ways[size - 1, total - length]:
                return [length, *self._take(size - 1, total - length)]
            self.change(length, 1)
        raise AssertionError(f"the index promised {size} pieces that make {total}")


def _pack_exact_fits(
    index: SubsetSumIndex, capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Greedily fill sequences exactly, longest pieces first, returning patterns and leftover counts."""
    patterns, residuals = [], {}
    while first_length := index.longest(capacity):
        pieces, gap, complement = Counter(), capacity, None
        while complement is None and (length := index.longest(gap)):
            index.change(length, -1)
            pieces[length] += 1
            gap -= length
            complement = index.take_complement(gap)
        if complement is None:
            for length, count in pieces.items():
                index.change(length, count)
            residuals[first_length] = index.available[first_length]
            index.change(first_length, -residuals[first_length])
            continue
        pieces.update(complement)
        extra_copies = min(
            index.available[length] // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            index.change(length, -extra_copies * count)
        patterns.append(PackingPattern(pieces, 1 + extra_copies))
    return patterns, residuals


def _pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, placing pieces of equal length in bulk."""

    def get_free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.pieces.items()
        )

    sorted_patterns: list[PackingPattern] = []
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(sorted_patterns, length, key=get_free_space)
            best_fit = (
                sorted_patterns.pop(idx)
                if idx < len(sorted_patterns)
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(get_free_space(best_fit) // length, remaining)
            num_filled = min(best_fit.copies, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                sorted_patterns,
                PackingPattern(
                    best_fit.pieces + Counter({length: per_sequence}), num_filled
                ),
                key=get_free_space,
            )
            if best_fit.pieces and num_filled < best_fit.copies:
                insort(
                    sorted_patterns,
                    PackingPattern(best_fit.pieces, best_fit.copies - num_filled),
                    key=get_free_space,
                )
    return sorted_patterns


def plan_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that cover every piece once: exact fits first, then best fit for the rest."""
    exact_patterns, residuals = _pack_exact_fits(
        SubsetSumIndex(length_counts, capacity), capacity
    )
    return exact_patterns + _pack_best_fit_decreasing(residuals, capacity)


SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def generate_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield `SLOT_SCHEMA` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pieces, copies in patterns:
        offset = 0
        for length, count in pieces.items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + count * copies,
                "per_sequence": count,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += count * copies
            offset += count * length
        sequence_id += copies
