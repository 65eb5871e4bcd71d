"""Bin packing by branch and bound, one bin at a time.

Implements bin completion from Korf, "A New Algorithm for Optimal Bin Packing" (2002). Each search node completes the
bin containing the largest remaining item and branches on its undominated completions, fullest first. A branch is
pruned once it wastes too much space to beat the incumbent, which starts as the best-fit decreasing solution.

Items are represented by their lengths. Sets of lengths are integer bitsets in which bit ``n`` represents length ``n``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Bin = list[int]


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing length order, placing each in the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_bitset = 0
    for length in sorted(lengths, reverse=True):
        if residual_bitset >> length:
            residual = length + _lowest_set_bit(residual_bitset >> length)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_bitset |= 1 << (residual - length)
    return bins


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count. Space beside long items is wasted unless short items can fill it."""
    counts = Counter(lengths)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -carry)
        carry = max(0, carry)
    return -(
        -(sum(length * count for length, count in counts.items()) + waste) // capacity
    )


class _SearchState:
    """Tracks the unpacked items and the remaining step budget of the search."""

    def __init__(self, lengths: Iterable[int], steps: int):
        self.counts = Counter(lengths)
        self.lengths = sum(1 << length for length in self.counts)
        self.steps = steps

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths ^= 1 << length

    def put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.lengths |= 1 << length

    def _next_length(self, remaining: int, max_length: int) -> int:
        """Return the longest item up to ``max_length`` that could start a subset summing to ``remaining``, or 0."""
        min_length = _lowest_set_bit(self.lengths)
        while (
            length := (
                self.lengths & ((2 << min(max_length, remaining)) - 1)
            ).bit_length()
            - 1
        ) > 0:
            min_extra_items = (remaining - 1) // length
            if length + min_extra_items * min_length <= remaining:
                return length
            max_length = max(remaining - min_extra_items * min_length, 0)
        return 0

    def _subsets(self, target_sum: int) -> Iterator[Bin]:
        """Yield each subset summing to ``target_sum``, longest items first. Its items are unavailable while yielded."""
        subset: Bin = []
        max_length = target_sum
        while self.steps > 0:
            self.steps -= 1
            if not target_sum:
                yield subset
            if length := self._next_length(target_sum, max_length):
                self.take(length)
                subset.append(length)
                target_sum = target_sum - length
                max_length = length
            elif subset:
                self.put_back(length := subset.pop())
                target_sum = target_sum + length
                max_length = length - 1
            else:
                return
        for length in subset:
            self.put_back(length)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item could be added, or replace a shorter item or several totaling at most its length."""
        subset_sums, multi_item_sums = 1, 0
        for length in completion:
            multi_item_sums |= (subset_sums ^ 1) << length
            subset_sums |= subset_sums << length
        return bool(multi_item_sums & self.lengths) or any(
            subset_sums << gain & self.lengths for gain in range(1, waste + 1)
        )

    def completions(self, capacity: int, allowed_waste: int) -> Iterator[Bin]:
        """Yield each undominated bin with the longest item, fullest first. Its items are unavailable while yielded."""
        self.take(longest := self.lengths.bit_length() - 1)
        residual = capacity - longest
        for waste in range(min(residual, allowed_waste) + 1):
            for completion in self._subsets(residual - waste):
                if not self._is_dominated(completion, waste):
                    yield [longest, *completion]
        self.put_back(longest)


def branch_and_bound(incumbent: list[Bin], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing of the incumbent's items found within ``steps`` steps. Optimal given enough steps."""
    lengths = [length for items in incumbent for length in items]
    total_length = sum(lengths)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    if len(incumbent) == lower_bound:
        return incumbent
    state = _SearchState(lengths, steps)
    path: list[Bin] = []
    waste = max_depth = 0
    branches = [
        state.completions(capacity, (len(incumbent) - 1) * capacity - total_length)
    ]
    while branches and len(incumbent) > lower_bound:
        allowed_waste = (len(incumbent) - 1) * capacity - total_length - waste
        if (completed_bin := next(branches[-1], None)) is None:
            # At a dead end, pack the remaining items with best-fit decreasing, which often improves the incumbent.
            if len(path) > max_depth:
                max_depth = len(path)
                incumbent = min(
                    incumbent,
                    path + best_fit_decreasing(state.counts.elements(), capacity),
                    key=len,
                )
            if not state.steps:
                break
            branches.pop()
            waste -= capacity - sum(path.pop()) if path else 0
        elif (residual := capacity - sum(completed_bin)) <= allowed_waste:
            if state.lengths:
                path.append(completed_bin)
                waste += residual
                branches.append(state.completions(capacity, allowed_waste - residual))
            else:
                incumbent = [*path, completed_bin]
    return incumbent
