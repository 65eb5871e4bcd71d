"""Group text suffixes into fragments so that suffixes with a long common prefix can be routed to the same shard.

Each suffix is anchored at the minimizer of its first ``window`` bytes: the position whose eight bytes have the
smallest hash, as in Schleimer et al., "Winnowing" (2003). Identical windows select the same anchor regardless of their
offset. Adjacent suffixes usually share an anchor position, and each such run forms a fragment: about 35 suffixes in
134 bytes for a 100-byte window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotline.llm.arrays import mix_hashes, sorted_unique

MIN_WINDOW_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Windows per chunk, sized so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Fragments(NamedTuple):
    """Each fragment's start offset, the number of bytes its windows cover, and the hash of its anchor bytes."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def _anchor_length(window: int) -> int:
    """Return about a third of the window size. Shorter anchors repeat by chance; longer ones create more fragments."""
    return 8 * max(1, window // 24)


def fragment_width(window: int) -> int:
    """Return the maximum fragment length in bytes, rounded up to whole 64-bit words."""
    return -(-(2 * window - _anchor_length(window)) // 8) * 8


def _find_anchor_changes(
    unaligned_words: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows at which the anchor changes, and the new anchor positions. Ties go to the leftmost."""
    change_points = []
    anchor_positions = []
    prev_anchor = -1
    for start in range(0, num_windows, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, num_windows) + num_candidates - 1
        minima = unaligned_words[
            start:end
        ] * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(start, end, dtype=np.uint64)
        span = 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        positions = minima.astype(np.uint32)
        changed = np.flatnonzero(
            np.append(positions[0] != prev_anchor, positions[1:] != positions[:-1])
        )
        change_points.append(start + changed)
        anchor_positions.append(positions[changed])
        prev_anchor = positions[-1]
    return np.concatenate(change_points), np.concatenate(anchor_positions)


def find_fragments(data: np.ndarray, offsets: np.ndarray, window: int) -> Fragments:
    """Return the fragments of the texts delimited by ``offsets``, in order.

    Every window that lies entirely within a text belongs to one fragment.
    """
    if len(data) < window:
        return Fragments(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
    unaligned_words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    change_points, anchor_positions = _find_anchor_changes(
        unaligned_words, len(data) - window + 1, window - _anchor_length(window) + 1
    )
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = sorted_unique(np.concatenate([change_points, offsets, stops]))
    valid_indices = np.flatnonzero(
        boundaries[:-1] < stops[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[valid_indices]
    anchor_hashes = np.zeros(len(valid_indices), np.uint64)
    anchor_positions = anchor_positions[
        np.searchsorted(change_points, starts, "right") - 1
    ].astype(np.int64)
    for byte_offset in range(0, _anchor_length(window), 8):
        anchor_hashes = mix_hashes(
            anchor_hashes + unaligned_words[anchor_positions + byte_offset]
        )
    return Fragments(
        starts, boundaries[valid_indices + 1] - starts + window - 1, anchor_hashes
    )


def to_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Copy byte ranges, which must be sorted by start, into zero-padded rows of ``width`` bytes."""
    padded = np.pad(data[starts[0] : starts[-1] + width], (0, width))
    rows = sliding_window_view(padded, width)[starts - starts[0]]
    rows *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return rows


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row produced by ``to_padded_rows``."""
    words = np.ascontiguousarray(rows).view("<u8")
    return mix_hashes(
        words + np.arange(words.shape[1], dtype=np.uint64) * _HASH_MULTIPLIER
    ).sum(axis=1)
