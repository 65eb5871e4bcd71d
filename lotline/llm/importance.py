"""Quality selection by importance resampling, from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023).

A generative model over hashed unigrams and bigrams is fitted on all documents of each of the target and raw corpora.
As in the paper, weights are computed per passage, and the passages cover each text in full. A passage's weight is its
likelihood ratio under the two models. A document is sampled when one of its passages is, and the passages share the
document's prior probability, so its weight is the mean of theirs. Taking the top k by log weight plus Gumbel noise
samples k documents without replacement, in proportion to their weights.

Null and empty texts have weight 1, as do all texts if the target has no words. Texts are never truncated. Each row is
sampled individually, but its noise depends only on ``doc_id`` and the seed, so runs are reproducible. Ties go to the
smaller id. Empty input gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    sizes_to_offsets,
    mix_hashes,
    offsets_to_row_indices,
    concat_ranges,
)
from lotline.llm.texts import count_buckets, map_text, hash_words, struct_array
from lotline.operators.ordering import sort_and_number
from lotline.session import materialize_as_table

NUM_BUCKETS = 1 << 16
# Weights grow exponentially with length, which is why the paper compares passages of 128 words.
PASSAGE_WORDS = 128


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash bucket of each unigram and bigram, the index of its last word, and the texts' word offsets."""
    hashes, offsets = hash_words(texts)
    bigram_ends = np.flatnonzero(np.diff(offsets_to_row_indices(offsets)) == 0) + 1
    features = np.concatenate(
        [hashes, mix_hashes(mix_hashes(hashes[bigram_ends - 1]) + hashes[bigram_ends])]
    )
    return (
        (features % num_buckets).astype(np.int64),
        np.concatenate([np.arange(len(hashes)), bigram_ends]),
        offsets,
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    The raw model uses add-one smoothing. The target model is smoothed towards the raw model with the same total
    pseudocount, so a bucket for which a small target corpus has no evidence neither favors nor penalizes a document.
    """

    def count_features(docs: DataFrame) -> np.ndarray:
        return count_buckets(
            docs, lambda texts: _hash_ngram_features(texts, num_buckets)[0], num_buckets
        )

    raw_counts = count_features(raw)
    target_counts = count_features(target)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, the full-text ``log_ratio`` and the ``log_weight`` of each document.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words, and a bigram belongs to the
    passage of its second word. For a text that fits in one passage, ``log_weight`` equals ``log_ratio``.
    """

    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        buckets, word_indices, offsets = _hash_ngram_features(texts, len(log_ratios))
        word_counts = np.diff(offsets)
        text_indices = offsets_to_row_indices(offsets)
        passage_counts = np.maximum(1, -(-word_counts // passage_words))
        passage_offsets = sizes_to_offsets(passage_counts)[:-1]
        passage_indices = (
            passage_offsets[text_indices]
            + concat_ranges(0, word_counts)
            * passage_counts[text_indices]
            // word_counts[text_indices]
        )
        passage_log_ratios = np.bincount(
            passage_indices[word_indices], log_ratios[buckets], passage_counts.sum()
        ).astype(np.float64)
        return struct_array(
            n_features=np.maximum(0, 2 * word_counts - 1),
            log_ratio=np.add.reduceat(passage_log_ratios, passage_offsets),
            log_weight=np.logaddexp.reduceat(passage_log_ratios, passage_offsets)
            - np.log(passage_counts),
        )

    stats = map_text(
        compute_batch_weights, "n_features bigint, log_ratio double, log_weight double"
    ).alias("sums")
    return docs.select(F.col("doc_id").cast("bigint"), stats).select("doc_id", "sums.*")


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise derived from a hash of ``doc_id``, so it is deterministic across task retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def gumbel_top_k(weights: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add each row's rank in the sampling order as ``draw``, and flag the top ``k`` rows as ``selected``.

    ``k`` is ``fraction`` of the row count, rounded. It grows with the corpus, so ranking uses a distributed sort.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The share to select must lie between 0 and 1, not at {fraction}."
        )
    keyed = materialize_as_table(
        weights.withColumn("_key", -(F.col("log_weight") + gumbel_noise(seed)))
    )
    ranked = (
        sort_and_number(keyed, ["_key", "doc_id"])
        .drop("_key")
        .withColumnRenamed("position", "draw")
    )
    return ranked.withColumn(
        "selected", F.col("draw") <= round(fraction * keyed.count())
    )


def importance_resample(
    raw: DataFrame,
    target: DataFrame,
    fraction: float,
    num_buckets: int = NUM_BUCKETS,
    seed: int = 0,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Weight every raw document and select a ``fraction`` of them that resembles the target. No text is shuffled."""
    return gumbel_top_k(
        compute_importance_weights(
            raw, fit_log_ratios(target, raw, num_buckets), passage_words
        ),
        fraction,
        seed,
    )
