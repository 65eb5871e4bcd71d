"""An n-gram trie with Elias-Fano encoded levels, from Pibiri and Venturini, "Efficient Data Structures for Massive
N-Gram Datasets" (2017).

Each n-gram is packed into an integer key with ``SYMBOL_BITS`` bits per symbol: the context words, most recent first,
followed by the predicted word. The last level stores discounted probabilities and the second-to-last stores backoff
weights, each quantized to one byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np

from lotline.llm.arrays import sizes_to_offsets, find_run_offsets
from lotline.llm.elias_fano import EliasFano

SYMBOL_BITS = 21
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1

# Maps each byte to a probability, from 1 down to 1e-16. Resolution is finest where quantization error matters most.
_CODEBOOK = 10 ** -np.square(np.arange(256) * 4 / 255)


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(np.sqrt(np.abs(np.log10(probabilities))) * 255 / 4), 255
    ).astype(np.uint8)


@dataclass(frozen=True)
class TrieLevel:
    """One level of the trie. The children of parent ``i`` span ``pointers[i]`` to ``pointers[i + 1]``.

    ``symbols`` starts with 0 and stores each child's symbol plus the last value before its sibling group. This makes
    the whole level monotonically increasing, so a child can be found by a successor search relative to its context.
    """

    pointers: EliasFano
    symbols: EliasFano

    @classmethod
    def of(cls, symbols: np.ndarray, pointers: np.ndarray) -> TrieLevel:
        """Encode a level. Symbols must be positive and sorted within each sibling group."""
        bases = sizes_to_offsets(symbols[pointers[1:] - 1])[:-1]
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, symbols + np.repeat(bases, np.diff(pointers)))),
        )

    def find(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given symbol, or -1. Consecutive equal parents are looked up once."""
        run_offsets = find_run_offsets(parents)
        parents = parents[run_offsets[:-1]]
        start, end = np.split(self.pointers[np.concatenate([parents, parents + 1])], 2)
        index, is_equal = self.symbols.successor(
            np.repeat(self.symbols[start], np.diff(run_offsets)) + symbols
        )
        return np.where(
            is_equal & (index <= np.repeat(end, np.diff(run_offsets))), index - 1, -1
        )


@dataclass(frozen=True)
class NgramTrie:
    """A trie of the n-grams of a single order for a subset of contexts."""

    probabilities: np.ndarray
    backoffs: np.ndarray
    levels: list[TrieLevel]

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, order: int, discount: float
    ) -> NgramTrie:
        """Build a trie from sorted, distinct n-grams, smoothing their counts with absolute discounting."""
        context_offsets = find_run_offsets(keys >> SYMBOL_BITS)
        totals = np.diff(sizes_to_offsets(counts)[context_offsets])
        sizes = np.diff(context_offsets)
        quantized = _quantize(
            (counts - discount) / np.repeat(totals, sizes)
        ), _quantize(discount * sizes / totals)
        levels = []
        for _ in range(order):
            pointers = find_run_offsets(keys >> SYMBOL_BITS)
            levels.insert(0, TrieLevel.of(keys & SYMBOL_MASK, pointers))
            keys = keys[pointers[:-1]] >> SYMBOL_BITS
        return cls(*quantized, levels)

    def arrays(self) -> list[np.ndarray]:
        """Return the trie as flat arrays for serialization."""
        level_arrays = (
            sequence.words
            for level in self.levels
            for sequence in (level.pointers, level.symbols)
        )
        return [self.probabilities, self.backoffs, *level_arrays]

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> NgramTrie:
        """Create a trie backed directly by its serialized arrays."""
        return cls(
            *arrays[:2],
            [TrieLevel(*map(EliasFano, pair)) for pair in batched(arrays[2:], 2)],
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's probability, interpolated with its lower-order probability. Sorted keys are faster."""
        if not len(self.probabilities):
            return lower_order_probs
        result = lower_order_probs.copy()
        active = np.arange(len(keys))
        nodes = np.zeros(len(keys), np.int64)
        for levels_below, level in zip(range(len(self.levels))[::-1], self.levels):
            prefixes = keys[active] >> SYMBOL_BITS * levels_below
            run_offsets = find_run_offsets(prefixes)
            nodes = np.repeat(
                level.find(
                    nodes[run_offsets[:-1]], prefixes[run_offsets[:-1]] & SYMBOL_MASK
                ),
                np.diff(run_offsets),
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if levels_below == 1:
                result[active] *= _CODEBOOK[self.backoffs[nodes]]
        result[active] += _CODEBOOK[self.probabilities[nodes]]
        return result
