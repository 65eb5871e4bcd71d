"""Elias-Fano encoding of non-decreasing integer sequences, searchable without decompression.

The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector: each possible high value
starts a bucket with a 0, followed by a 1 for each element in that bucket. This takes about ``2 + log2(max_value / n)``
bits per element. All operations are vectorized over arrays of queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lotline.llm.arrays import sizes_to_offsets


def _select_bits(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, bit: int
) -> np.ndarray:
    """Return the position of the ``ranks``-th occurrences of ``bit``, given its count before each word."""
    if len(ranks) > len(words):
        # With more queries than words, a single scan of the bits is cheaper than a binary search per query.
        return np.flatnonzero(
            np.unpackbits(words.view(np.uint8), bitorder="little") == bit
        )[ranks]
    index = np.searchsorted(prefix_counts, ranks, "right") - 1
    word = words[index] if bit else ~words[index]
    rank_in_word = (ranks - prefix_counts[index]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for width in np.array([32, 16, 8, 4, 2, 1], np.uint8):
        bit_offset += (
            np.bitwise_count(word << (64 - width - bit_offset)) <= rank_in_word
        ) * width
    return 64 * index + bit_offset


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence.

    ``words`` holds a header (low-bit width, maximum value, number of high-bit words) followed by both bit arrays.
    """

    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode values from 0 to 2**63 - 1."""
        values, max_value = values.astype("<i8"), int(values.max(initial=0))
        width = min(56, max(0, (max_value // max(1, len(values))).bit_length() - 1))
        highs = np.zeros(len(values) + (max_value >> width) + 3, bool)
        highs[(values >> width) + np.arange(1, len(values) + 1)] = True
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        packed = (np.packbits(bits, bitorder="little") for bits in (highs, lows))
        highs, lows = (
            np.pad(part, (0, 16 - len(part) % 8)).view("<u8") for part in packed
        )
        return cls(
            np.concatenate(
                [np.array([width, max_value, len(highs)], "<u8"), highs, lows]
            )
        )

    @cached_property
    def _width(self) -> int:
        return int(self.words[0])

    @cached_property
    def _highs(self) -> np.ndarray:
        return self.words[3 : 3 + int(self.words[2])]

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._highs))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(~self._highs))

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        lows = self.words[3 + len(self._highs) :]
        unaligned_words = np.ndarray(lows.nbytes - 7, "<i8", lows, strides=1)
        bit_offsets = indexes * self._width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return _select_bits(
            self._highs, self._ones_before, indexes, 1
        ) - indexes - 1 << self._width | self._lows(indexes)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(
            values >> self._width, (int(self.words[1]) >> self._width) + 1
        )
        ranks = np.concatenate([high, high + 1])
        start, end = np.split(
            _select_bits(self._highs, self._zeros_before, ranks, 0) - ranks, 2
        )
        target_lows = values & (1 << self._width) - 1
        # Binary search within each high-bits bucket. Most buckets are small, so most queries only run the last steps.
        steps = np.frexp(end - start)[1].astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        lower = start[order] - 1
        upper = end[order] - 1
        targets = target_lows[order]
        for step, first_active in reversed(
            list(enumerate(np.cumsum(np.bincount(steps))[:-1]))
        ):
            probe = np.minimum(lower[first_active:] + (1 << step), upper[first_active:])
            np.copyto(
                lower[first_active:],
                probe,
                where=self._lows(probe) < targets[first_active:],
            )
        start[order] = lower + 1
        return start, (start < end) & (self._lows(start) == target_lows)
