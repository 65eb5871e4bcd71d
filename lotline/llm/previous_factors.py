"""Longest previous factors (LPF) from a suffix array, following Crochemore and Ilie, "Computing Longest Previous
Factor in Linear Time and Applications" (2008).

Among the suffixes that start before a given suffix, the longest common prefix (LCP) is with the nearest one to its left
or right in the suffix array. The length of that prefix is the minimum of the LCP array between the two.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array of adjacent suffixes, the latter padded with 0 at both ends.

    Each suffix is a row of bytes, zero-padded beyond its length.
    """
    width = suffixes.shape[1]
    suffix_array = np.lexsort(
        (lengths, np.ascontiguousarray(suffixes).view(f"S{width}")[:, 0])
    )
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    lengths = lengths[suffix_array]
    is_mismatch = np.ones((len(sorted_suffixes) - 1, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[:, :width])
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return suffix_array.astype(np.int32), np.pad(lcp, 1).astype(np.int32)


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each suffix array entry, return its LCP with the nearest preceding entry that has a smaller position.

    Uses binary lifting: entries skip larger positions in decreasing powers of two that sum to at least ``max_distance``.
    """
    # Level k holds the minimum position and the minimum LCP over the 2**k entries before each entry.
    sparse_table = [
        (np.append(np.int32(-1), suffix_array[:-1]), np.append(np.int32(0), lcp[:-2]))
    ]
    for level in range(max_distance.bit_length() - 1):
        sparse_table.append(
            tuple(
                np.minimum(minima, np.roll(minima, 1 << level))
                for minima in sparse_table[-1]
            )
        )
    cursors = np.arange(len(suffix_array))
    prefix_lengths = lcp[:-1].copy()
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        active = np.flatnonzero(min_position[cursors] > suffix_array)
        prefix_lengths[active] = np.minimum(
            prefix_lengths[active], min_lcp[cursors[active]]
        )
        cursors[active] -= 1 << level
    return prefix_lengths


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with an earlier one, or 0 if below ``min_length``."""
    factors = np.zeros(len(suffixes), np.int32)
    if len(suffixes):
        suffix_array, lcp = build_suffix_array(suffixes, lengths)
        lcp[lcp < min_length] = 0
        max_distance = int(np.diff(np.flatnonzero(lcp == 0)).max())
        next_smaller_lcp = _lcp_with_previous_smaller(
            suffix_array[::-1], lcp[::-1], max_distance
        )[::-1]
        factors[suffix_array] = np.maximum(
            _lcp_with_previous_smaller(suffix_array, lcp, max_distance),
            next_smaller_lcp,
        )
    return factors
