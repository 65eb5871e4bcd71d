"""Detection of runs (maximal repetitions) from their Lyndon roots.

The first phase of Baier's suffix sorter ("Linear-time Suffix Sorting", 2016) groups suffixes by their longest Lyndon
prefix, so it yields the Lyndon array without a suffix array. By the runs theorem of Bannai et al. (2017), every run
has such a Lyndon word as its root, under either the symbol order or its reverse.
"""

from __future__ import annotations

import numpy as np

from lotline.llm.arrays import find_run_offsets

# Approximate number of symbols compared per vectorized step of the longest common extension (LCE) search.
_MAX_COMPARISONS_PER_STEP = 1 << 20
# Beyond this many comparisons per symbol, prefix doubling is cheaper than direct comparison.
_MAX_DIRECT_COMPARISONS = 64


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and its group: a rank shared by equal words.

    Suffixes are initially grouped by their first symbol. The highest remaining group is always final. Each member's
    word is appended to that of the nearest preceding suffix in a lower group, which then moves to a new group directly
    above its old one.
    """
    sorted_suffixes = np.argsort(symbols, kind="stable")
    offsets = find_run_offsets(symbols[sorted_suffixes])
    ranks = np.argsort(sorted_suffixes)
    counts = np.zeros(len(symbols), np.int64)
    counts[offsets[:-1]] = np.diff(offsets)
    # A group's id is its start offset in the sort order. Position -1 is a sentinel that ranks below every group.
    groups = np.append(np.repeat(offsets[:-1], np.diff(offsets))[ranks], -1)
    word_ends = np.arange(1, len(symbols) + 1)
    arrays = (sorted_suffixes, ranks, groups, counts, word_ends, np.empty_like(ranks))
    order, rank, group, size, word_end, parent = map(memoryview, arrays)

    def promote(suffixes: list[int]) -> None:
        for suffix in suffixes:
            old_group = group[suffix]
            size[old_group] = remaining = size[old_group] - 1
            old_rank = rank[suffix]
            last_suffix = order[old_group + remaining]
            (
                order[old_rank],
                rank[last_suffix],
                order[old_group + remaining],
                rank[suffix],
            ) = (last_suffix, old_rank, suffix, old_group + remaining)
        for suffix in suffixes:
            group[suffix] += size[group[suffix]]
        for suffix in suffixes:
            size[group[suffix]] += 1

    group_end = len(symbols)
    while group_end:
        group_start = group[order[group_end - 1]]
        child_counts = {}
        for member in sorted(order[group_start:group_end]):
            prev = member - 1
            while group[prev] >= group_start:
                prev = parent[prev]
            parent[member] = prev
            if prev >= 0:
                word_end[prev], child_counts[prev] = (
                    word_end[member],
                    child_counts.get(prev, 0) + 1,
                )
        if len(child_counts) == group_end - group_start:
            promote(list(child_counts))
        else:
            # A suffix extended by more copies of the word ranks higher, so it must leave its group first.
            suffixes_by_count = {}
            for suffix, count in child_counts.items():
                suffixes_by_count.setdefault(count, []).append(suffix)
            for count in sorted(suffixes_by_count, reverse=True):
                promote(suffixes_by_count[count])
        group_end = group_start
    return word_ends - np.arange(len(symbols)), groups[:-1]


def _common_extensions_by_doubling(
    terminated: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute longest common extensions by prefix doubling, following Karp, Miller and Rosenberg (1972).

    Equal substrings of each power-of-two length get equal ranks, derived from the ranks of their halves.
    ``terminated`` must end with a unique sentinel.
    """
    levels, keys = [], terminated
    while (keys[left] == keys[right]).any():
        ranks = np.unique(keys, return_inverse=True)[1]
        keys = ranks << 32 | ranks.take(
            np.arange(len(ranks)) + (1 << len(levels)), mode="clip"
        )
        levels.append(ranks.astype(np.int32))
    lce = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lce[ranks[left + lce] == ranks[right + lce]] += 1 << level
    return lce


def longest_common_extensions(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_direct_comparisons: int = _MAX_DIRECT_COMPARISONS,
) -> np.ndarray:
    """Return the length of the longest common prefix of the suffixes at each pair of distinct positions.

    Most pairs mismatch immediately, so they are compared directly, over a window that doubles at each step. Many long
    extensions would make that quadratic, so after ``max_direct_comparisons`` comparisons per symbol the remaining
    pairs fall back to prefix doubling.
    """
    terminated = np.append(symbols, symbols.min(initial=0) - 1)
    budget = max_direct_comparisons * len(symbols)
    lce, active_pairs, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active_pairs) and budget > 0:
        offsets = lce[active_pairs, None] + np.arange(width)
        left_window, right_window = (
            terminated.take(positions[active_pairs, None] + offsets, mode="clip")
            for positions in (left, right)
        )
        matched = np.logical_and.accumulate(left_window == right_window, axis=1).sum(
            axis=1
        )
        lce[active_pairs] += matched
        active_pairs = active_pairs[matched == width]
        width = min(2 * width, 1 + _MAX_COMPARISONS_PER_STEP // (len(active_pairs) + 1))
        budget = budget - offsets.size
    lce[active_pairs] += _common_extensions_by_doubling(
        terminated, (left + lce)[active_pairs], (right + lce)[active_pairs]
    )
    return lce


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for runs of at least ``min_length`` and ``min_exponent`` periods."""
    size, results = len(symbols), []
    for signed_symbols in (symbols, -symbols):
        lengths, groups = compute_lyndon_groups(signed_symbols)
        positions = np.arange(size)
        # Keep only the first of consecutive equal roots, so that a long run does not take quadratic time.
        is_repeated_root = (positions >= lengths) & (
            groups[positions - lengths] == groups
        )
        roots = np.flatnonzero(~is_repeated_root & (lengths * min_exponent <= size))
        periods = lengths[roots]
        forward_lce = longest_common_extensions(symbols, roots, roots + periods)
        backward_lce = longest_common_extensions(
            symbols[::-1], size - roots - periods, size - roots
        )
        runs = np.column_stack(
            [roots - backward_lce, periods, backward_lce + periods + forward_lce]
        )
        results.append(
            runs[runs[:, 2] >= np.maximum(min_length, min_exponent * periods)]
        )
    return np.unique(np.concatenate(results), axis=0)
