"""Shingle sets, b-bit MinHash signatures, and bucket keys for finding similar signatures.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Signatures are compared by Hamming distance: the number of symbols in which they differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import sizes_to_offsets, mix_hashes, sorted_unique
from lotline.llm.texts import hash_words


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the offsets of each text's set.

    A text with fewer than ``shingle_size`` words forms a single shingle, and a text with no words has none.
    """
    words, offsets = hash_words(texts)
    # Pad after each text so that short texts fill a shingle and no shingle crosses into the next text.
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = mix_hashes(hashes + padded[shift : shift + len(hashes)])
    shingle_sets = [
        sorted_unique(
            hashes[start + shingle_size * row :][
                : max(end - start - shingle_size + 1, end > start)
            ]
        )
        for row, (start, end) in enumerate(pairwise(offsets.tolist()))
    ]
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of ``chunks`` chunks, each with ``chunk_symbols`` symbols of up to 16 ``bits``.

    By the pigeonhole principle, two signatures within ``max_distance`` have a chunk with at most ``chunk_errors``
    mismatches. Each chunk emits one key for every way to omit that many symbols, so such signatures always share a key.
    """

    chunks: int = 26
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that the signatures of two sets of this Jaccard similarity exceed ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        miss_distances = range(self.max_distance + 1, self.length + 1)
        return sum(
            math.comb(self.length, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.length - n)
            for n in miss_distances
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set: ``bits`` bits of its MinHash under each of ``length`` permutations."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.zeros((self.length, len(offsets) - 1), np.uint64)
        starts = offsets[non_empty]
        for row, multiplier in zip(
            min_hashes,
            mix_hashes(np.arange(1, self.length + 1, dtype=np.uint64)).astype(np.uint32)
            | 1,
        ):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        return (mix_hashes(min_hashes.T) >> 64 - self.bits).astype(np.uint16, order="C")

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return a (``key``, ``doc_id``) row for each ``signature`` chunk and each combination of omitted symbols."""
        chunks = signatures.select(
            "doc_id",
            "signature",
            F.explode(F.lit(list(range(self.chunks)))).alias("chunk"),
        )
        names = [f"symbol_{position}" for position in range(self.chunk_symbols)]
        start = F.col("chunk") * self.chunk_symbols
        symbols = {
            name: F.substr("signature", 2 * (start + position) + 1, F.lit(2))
            for position, name in enumerate(names)
        }
        subsets = enumerate(combinations(names, self.chunk_symbols - self.chunk_errors))
        keys = F.array(
            *(
                F.xxhash64("chunk", F.lit(subset_id), *subset)
                for subset_id, subset in subsets
            )
        )
        return chunks.withColumns(symbols).select(
            F.explode(keys).alias("key"), "doc_id"
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of left and right signatures within ``max_distance``."""
        if len(left) * len(right) < 5000:
            return (left[:, None] != right).sum(axis=2) <= self.max_distance
        distances = np.zeros((len(left), len(right)), np.min_scalar_type(self.length))
        for left_symbols, right_symbols in zip(left.T.copy(), right.T.copy()):
            distances += (left_symbols[:, None] != right_symbols).view(np.uint8)
        return distances <= self.max_distance
