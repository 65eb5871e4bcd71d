"""Stream full document texts to Python workers in small Arrow slices and tokenize them into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    sizes_to_offsets,
    flatten_binary,
    mix_hashes,
    concat_ranges,
    slices,
)

# Intermediate arrays are about 20x the size of the input text, so this bounds Python worker memory.
SLICE_BYTES = 2 << 20
# The SplitMix64 increment, whose multiples are well spread over the 64-bit range.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``sanitized_text`` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text())


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return the partition count that gives about ``partition_bytes`` of text each, with at least one per core."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        -(-total_bytes // partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``target_bytes`` of text each."""
    return slices(pc.binary_length(texts).to_numpy(), target_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def map_text(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to ``sanitized_text`` as an Arrow UDF, one slice of rows at a time."""

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[rows]) for texts in batches for rows in iter_text_slices(texts)
        )

    return F.arrow_udf(compute_slices, result_type)(sanitized_text())


def count_buckets(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the occurrences of each bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(bucket_fn(batch["text"]), minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a single Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``bounds`` holds each text's offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, keep_case: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters unless ``keep_case`` is set."""
    tokens = pc.ascii_split_whitespace(texts if keep_case else pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _hash_blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash up to eight bytes from each start offset, together with the number of bytes remaining in the word."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    remaining = (ends - starts).view(np.uint64)
    return mix_hashes(
        (uint64_windows[starts] << 64 - 8 * np.minimum(remaining, 8))
        + remaining * _GOLDEN_RATIO_64
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word that ``split_words`` would produce, and each text's word offsets.

    Operates on the byte buffer without materializing strings. A word's hash is the sum of its 8-byte block hashes.
    """
    # Pad each text with eight spaces to terminate its last word and keep full-block reads in bounds.
    padding = pa.scalar(" " * 8, texts.type)
    empty = pa.scalar("", texts.type)
    data, text_offsets = flatten_binary(
        pc.ascii_lower(pc.binary_join_element_wise(texts, empty, padding))
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    hashes = _hash_blocks(data, starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        _hash_blocks(
            data, starts[word_idx] + 8 * concat_ranges(1, extra_blocks), ends[word_idx]
        ),
    )
    return hashes, np.searchsorted(starts, text_offsets)
