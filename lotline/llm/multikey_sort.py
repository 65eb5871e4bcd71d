"""Frequent phrase counting with multikey quicksort, from Bentley and Sedgewick, "Fast Algorithms for Sorting and
Searching Strings" (1997).

Only suffix pointers are reordered. Each partition is split three ways on the word at its current depth, and the part
equal to the pivot advances to the next word. Its suffixes share a prefix, so its size is that phrase's count. All
partitions are split in the same vectorized pass.
"""

from __future__ import annotations

import numpy as np

from lotline.llm.arrays import sizes_to_offsets


def find_frequent_prefixes(
    words: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    terminator: int,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a start position, the length and the count of each prefix shared by at least ``min_count`` suffixes.

    A suffix extends from its pointer to the next ``terminator`` in ``words``, and its weight is its occurrence count.
    A partition with a total weight below ``min_count`` cannot contain a frequent phrase, so it is pruned.
    """
    results = [(np.zeros(0, np.int64),) * 3]
    rng = np.random.default_rng(0)
    sizes = np.array([len(pointers)])
    depths = np.zeros(1, np.int64)
    while len(pointers):
        starts = sizes_to_offsets(sizes)[:-1]
        pivots = pointers[starts + rng.integers(sizes)]
        keys = words.take(pointers)
        pivot_keys = np.repeat(words[pivots], sizes)
        partitions = []
        for in_partition, depth_step in (
            (keys < pivot_keys, 0),
            (keys == pivot_keys, 1),
            (keys > pivot_keys, 0),
        ):
            counts = np.add.reduceat(weights * in_partition, starts, dtype=np.int64)
            is_active = counts >= min_count
            if depth_step:
                is_active &= words[pivots] != terminator
                results.append(
                    (
                        (pivots - depths)[is_active],
                        depths[is_active] + 1,
                        counts[is_active],
                    )
                )
            rows = np.flatnonzero(in_partition & np.repeat(is_active, sizes))
            new_sizes = np.diff(
                np.searchsorted(rows, starts[is_active]), append=len(rows)
            )
            partitions.append(
                (
                    pointers.take(rows) + depth_step,
                    weights.take(rows),
                    new_sizes,
                    depths[is_active] + depth_step,
                )
            )
        pointers, weights, sizes, depths = map(np.concatenate, zip(*partitions))
    return tuple(map(np.concatenate, zip(*results)))
