"""Exact counts of all frequent phrases in a corpus, per language.

Texts are ASCII-lowercased and split into segments at punctuation and line breaks; phrases never cross segments. Every
word starts a suffix of at most ``max_words`` words. Suffixes are partitioned by their first two words, so all
occurrences of a phrase land in one shard, where a multikey quicksort counts frequent phrases and prunes the rest.

To handle skew, a first pass detects hot prefixes such as "of the". Their suffixes are partitioned by one more word,
and each task emits a single partial sum for the prefix itself. Identical suffixes within a slice are pre-aggregated
into one weighted record. Hashes are used only for partitioning: words are compared as text, and neither the
vocabulary nor any counts are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    to_list_array,
    mix_hashes,
    concat_ranges,
    find_run_offsets,
)
from lotline.llm.multikey_sort import find_frequent_prefixes
from lotline.llm.packets import compress_rows, decompress_rows
from lotline.llm.texts import (
    Words,
    count_buckets,
    hash_words,
    estimate_partition_count,
    split_words,
    iter_text_slices,
    sanitized_text,
)
from lotline.session import materialize_as_table

MAX_WORDS = 4
MIN_COUNT = 30
UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Approximate input text per shard. Sorting its suffixes takes about 30 times as much memory.
SHARD_BYTES = 8 << 20

# Prefixes are counted in hash buckets. Each task receives a mask of the hot buckets, which is at most 4 MB.
_BUCKETS_PER_SHARD = 256
_MAX_BUCKETS = 1 << 22
# Terminates each serialized suffix. It cannot occur within a word.
_STOP_TOKEN = "."
# Sentinel ``leading`` value for rows that hold partial sums to aggregate rather than suffixes to sort.
_PARTIAL_SUMS_SHARD = 0
_ROUTED_SCHEMA = (
    "lang string, leading bigint, shard bigint, suffixes binary, weights array<int>"
)
_COUNTS_SCHEMA = "lang string, phrase string, count bigint"


def _split_on_delimiters(texts: pa.Array) -> pa.Array:
    """Split all texts on ``PHRASE_DELIMITERS`` and return the segments as one flat array."""
    data, offsets = flatten_binary(texts)
    delimiter_positions = np.flatnonzero(
        np.isin(np.arange(256), list(PHRASE_DELIMITERS)).take(data)
    )
    cleaned = data.copy()
    cleaned[delimiter_positions] = ord(" ")
    return to_binary_array(
        cleaned, np.sort(np.concatenate([offsets, delimiter_positions]))
    ).view(pa.string())


def _hash_prefixes(
    segments: pa.Array, max_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the 1- to ``max_words``-word phrases starting at each word, and each suffix's length."""
    hashes, offsets = hash_words(segments)
    prefix_hashes = [hashes]
    for step in range(1, max_words):
        prefix_hashes.append(mix_hashes(prefix_hashes[-1]) + np.roll(hashes, -step))
    return prefix_hashes, np.minimum(
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes)), max_words
    )


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _find_hot_buckets(
    docs: DataFrame, max_words: int, num_buckets: int, threshold: int
) -> np.ndarray:
    """Flag buckets with over ``threshold`` prefix occurrences. Prefixes in other buckets occur at most that often."""

    def bucket_prefixes(texts: pa.Array) -> np.ndarray:
        prefix_hashes, suffix_lengths = _hash_prefixes(
            _split_on_delimiters(texts), max_words
        )
        return np.concatenate(
            [
                _hash_to_bucket(hashes, num_buckets)[suffix_lengths > step]
                for step, hashes in enumerate(prefix_hashes)
            ]
        )

    return count_buckets(docs, bucket_prefixes, num_buckets) > threshold


def _deduplicate_suffixes(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and an occurrence count for each distinct suffix."""
    group_ids = words.codes[starts].astype(np.int64)
    for step in range(1, lengths.max()):
        next_codes = (words.codes.take(starts + step, mode="clip") + 1) * (
            step < lengths
        )
        group_ids = (
            pa.array(group_ids << 32 | next_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    weights = np.bincount(group_ids)
    representatives = np.empty(len(weights), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return representatives[weights > 0], weights[weights > 0]


def _route_suffixes(
    lang: pa.Scalar,
    texts: pa.Array,
    max_words: int,
    num_shards: int,
    hot_buckets: np.ndarray,
) -> Iterator:
    """Yield the suffixes of texts in one language, batched into rows by prefix length (``leading``) and shard."""
    segments = _split_on_delimiters(texts)
    words, (prefix_hashes, suffix_lengths) = split_words(segments), _hash_prefixes(
        segments, max_words
    )
    if not len(suffix_lengths):
        return
    token_strings = pc.binary_join_element_wise(
        pa.concat_arrays([words.vocabulary, pa.array([_STOP_TOKEN])]), "", " "
    )

    def build_batch(
        prefix_length: int, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        # Partial sums can go to any shard, so keep those from the same slice together.
        hashes = (
            prefix_hashes[prefix_length - 1][starts]
            if prefix_length
            else np.full(len(starts), prefix_hashes[0].sum())
        )
        shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
        order = np.argsort(shard_ids, kind="stable")
        shard_offsets = find_run_offsets(shard_ids[order])
        suffix_offsets = sizes_to_offsets(lengths[order] + 1)
        codes = words.codes.take(
            concat_ranges(starts[order], lengths[order] + 1), mode="clip"
        )
        codes[suffix_offsets[1:] - 1] = len(words.vocabulary)
        text, word_offsets = flatten_binary(token_strings.take(codes))
        columns = {
            "lang": pa.repeat(lang, len(shard_offsets) - 1),
            "leading": np.full(len(shard_offsets) - 1, prefix_length),
            "shard": shard_ids[order[shard_offsets[:-1]]].astype(np.int64),
            "suffixes": compress_rows(
                text, word_offsets[suffix_offsets[shard_offsets]]
            ),
            "weights": to_list_array(weights[order].astype(np.int32), shard_offsets),
        }
        return pa.record_batch(columns)

    def emit_deduplicated(
        prefix_length: int, starts: np.ndarray, max_length: int
    ) -> Iterator[pa.RecordBatch]:
        if len(starts):
            lengths = np.minimum(suffix_lengths[starts], max_length)
            representatives, weights = _deduplicate_suffixes(words, starts, lengths)
            yield build_batch(
                prefix_length,
                starts[representatives],
                lengths[representatives],
                weights,
            )

    yield build_batch(
        _PARTIAL_SUMS_SHARD,
        np.array([0]),
        np.array([0]),
        np.array([len(suffix_lengths)]),
    )
    pending = np.arange(len(suffix_lengths))
    for prefix_length, hashes in enumerate(prefix_hashes, 1):
        pending = pending[suffix_lengths[pending] >= prefix_length]
        is_hot = hot_buckets[_hash_to_bucket(hashes[pending], len(hot_buckets))]
        yield from emit_deduplicated(
            _PARTIAL_SUMS_SHARD, pending[is_hot], prefix_length
        )
        # Unigrams are emitted on their own; all their suffixes stay pending, to be partitioned by two words.
        yield from emit_deduplicated(
            prefix_length, pending[~is_hot], max_words if prefix_length > 1 else 1
        )
        pending = pending[is_hot] if prefix_length > 1 else pending


def _count_shard(shard: pa.Table, min_count: int) -> pa.Table:
    """Count one shard's frequent phrases. Those shorter than ``leading`` are skipped, as they span several shards."""
    text = decompress_rows(shard["suffixes"])
    tokens = pc.split_pattern(
        to_binary_array(text, np.array([0, len(text) - 1])).view(pa.string()), " "
    )
    words = tokens.values.dictionary_encode()
    codes = words.indices.to_numpy()
    stop_code = words.dictionary.index(_STOP_TOKEN).as_py()
    ends = np.flatnonzero(codes == stop_code)
    starts = np.append(0, ends[:-1] + 1)
    prefix_length = shard["leading"][0].as_py()
    lengths = ends - starts
    counts = pc.list_flatten(shard["weights"]).to_numpy()
    if prefix_length != _PARTIAL_SUMS_SHARD:
        frequent = find_frequent_prefixes(codes, starts, counts, stop_code, min_count)
        starts, lengths, counts = (
            column[frequent[1] >= prefix_length] for column in frequent
        )
    phrases = to_list_array(
        words.dictionary.take(codes[concat_ranges(starts, lengths)]),
        sizes_to_offsets(lengths),
    )
    lang = pa.repeat(shard["lang"][0], len(starts))
    return pa.table(
        {
            "lang": lang,
            "phrase": pc.binary_join(phrases, " "),
            "count": counts.astype(np.int64),
        }
    )


def partition_suffixes(
    docs: DataFrame, max_words: int = MAX_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return all suffixes with their ``weights``, batched by ``lang``, prefix length (``leading``) and ``shard``."""
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    num_shards = estimate_partition_count(docs, shard_bytes)
    # At roughly six bytes per word, a prefix is hot once it accounts for about a fifth of a shard.
    hot_buckets = _find_hot_buckets(
        docs,
        max_words,
        min(_BUCKETS_PER_SHARD * num_shards, _MAX_BUCKETS),
        shard_bytes // 32,
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_text_slices(texts):
                    yield from _route_suffixes(
                        language, texts[rows], max_words, num_shards, hot_buckets
                    )

    return docs.select(lang.alias("lang"), sanitized_text()).mapInArrow(
        route_batches, _ROUTED_SCHEMA
    )


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count all phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. Overlapping occurrences are all counted, and the empty phrase holds the
    total word count of its language. A null ``lang`` becomes ``und``, and null text is treated as empty. Text is never
    truncated, and duplicate rows are each counted. Empty input gives an empty result, and extra columns are ignored.
    ``shard_bytes`` does not affect the result.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("Phrases have at least one word and occur at least once.")
    shards = partition_suffixes(docs, max_words, shard_bytes).groupBy(
        "lang", "leading", "shard"
    )
    counts_df = shards.applyInArrow(
        lambda shard: _count_shard(shard, min_count), _COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return materialize_as_table(totals_df.where(F.col("count") >= min_count))
