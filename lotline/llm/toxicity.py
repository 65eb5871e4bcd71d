"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each token as toxic or not, based on the word, its prefixes and the adjacent tags. It is trained on
token labels. When only document labels are available, ``label_tokens`` infers token labels from them.
Forward-backward marginals give the toxic span offsets and are aggregated into a calibrated document score.
Scores depend only on the text. The model has a fixed size, and scoring requires no shuffle.

Null or empty texts score 0, as do all texts if the training data had no toxic examples. Texts are never truncated
for scoring, and identical texts get the same score. Training skips rows with a null id or label and deduplicates by
id, treating an id as toxic if any of its labels is. ``toxicity`` returns a Column, so column names cannot collide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    sizes_to_offsets,
    mix_hashes,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    slices,
    sorted_unique,
)
from lotline.llm.chain_crf import MAX_SCORE, Marginals, forward_backward
from lotline.llm.memory import release_memory
from lotline.llm.optimize import fit_logistic, minimize, sigmoid
from lotline.llm.texts import (
    Words,
    map_text,
    hash_strings,
    split_words,
    struct_array,
    iter_text_slices,
    sanitized_text,
)
from lotline.session import materialize_as_table

# Training sample limits: documents per label, total bytes of text, and tokens used to fit the CRF.
SAMPLE_DOCS = 4_000
SAMPLE_BYTES = 20 << 20
SAMPLE_TOKENS = 150_000

THRESHOLD = 0.5
BUCKETS = 1 << 22
PREFIX_LETTERS = range(3, 9)

_RESULT_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start: int, end: int>>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_TOKEN_PATTERN = re.compile(r"\S+", re.ASCII)
_L2_PENALTY = 0.1
_MAX_ATTRIBUTIONS_PER_DOC = 3
_WINDOW_SIZE = 4
_WORD_BATCH_SIZE = 30_000
# Batch size for collecting the sample to the driver. Tokenization uses batches a quarter of this size.
_FETCH_BYTES = 4 << 20


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each punctuation mark with a space, preserving character offsets."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]", " ")


def tokenize(texts: pa.Array | Iterable[pa.Array]) -> Words:
    """Split texts into lowercase alphanumeric tokens. Batched input is streamed rather than loaded all at once."""
    chunks = [split_words(pa.array([], pa.string()))]
    for batch in [texts] if isinstance(texts, pa.Array) else texts:
        chunks += [
            split_words(_normalize_text(batch[rows]))
            for rows in iter_text_slices(batch, _FETCH_BYTES // 4)
        ]
    release_memory()
    merged = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(),
        sizes_to_offsets([len(chunk.vocabulary) for chunk in chunks])[1:-1],
    )
    codes = np.concatenate(
        [code_map[chunk.codes] for code_map, chunk in zip(code_maps, chunks)]
    )
    return Words(
        merged.dictionary,
        codes,
        sizes_to_offsets(np.concatenate([np.diff(chunk.bounds) for chunk in chunks])),
    )


def _hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's prefixes (shortest first) and then the full word into buckets. Short words are null-padded."""
    if len(vocabulary) > _WORD_BATCH_SIZE:
        starts = range(0, len(vocabulary), _WORD_BATCH_SIZE)
        return np.concatenate(
            [
                _hash_word_features(vocabulary.slice(start, _WORD_BATCH_SIZE))
                for start in starts
            ]
        )
    max_len = PREFIX_LETTERS[-1]
    code_points = (
        vocabulary.to_numpy(zero_copy_only=False)
        .astype(f"U{max_len}")
        .view(np.uint32)
        .reshape(-1, max_len)
    )
    prefixes = np.cumsum(
        (code_points + 1) * mix_hashes(np.arange(1, max_len + 1, dtype=np.uint64)),
        axis=1,
    )
    hashes = np.column_stack(
        [mix_hashes(prefixes[:, PREFIX_LETTERS[0] - 1 :]), hash_strings(vocabulary)]
    )
    return (hashes & BUCKETS - 1).astype(np.int32)


def _document_features(marginals: Marginals, offsets: np.ndarray) -> np.ndarray:
    """Build per-document calibration features. Squaring keeps low probabilities from accumulating in long texts."""
    squared_sums = row_sums(np.square(marginals.tagged), offsets)
    lengths = np.diff(offsets)
    return np.column_stack(
        [
            np.ones(len(lengths)),
            np.log1p(squared_sums),
            np.log1p(100 * squared_sums / (lengths + 20)),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF: ``weights`` for the sorted feature ``buckets`` seen in training, a ``bias``, a transition
    weight (``bond``), and ``calibration`` coefficients that map document features to log odds.
    """

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float
    calibration: tuple[float, ...] = (MAX_SCORE, 0.0, 0.0)

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log odds, ignoring context."""
        bucket_weights = np.zeros(BUCKETS, np.float32)
        bucket_weights[self.buckets] = self.weights
        return self.bias + bucket_weights[_hash_word_features(vocabulary)].sum(
            axis=1, dtype=np.float64
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, expected toxic token count and toxic spans for each text."""
        normalized = _normalize_text(texts)
        words = split_words(normalized)
        marginals = forward_backward(
            self.word_scores(words.vocabulary)[words.codes], words.bounds, self.bond
        )
        is_toxic = marginals.tagged >= 0.5
        spans = [[]] * len(texts)
        for doc in np.flatnonzero(row_sums(is_toxic, words.bounds)):
            token_spans = [
                token.span()
                for token in _TOKEN_PATTERN.finditer(normalized[doc].as_py())
            ]
            edges = np.flatnonzero(
                np.diff(
                    is_toxic[words.bounds[doc] : words.bounds[doc + 1]],
                    prepend=0,
                    append=0,
                )
            )
            spans[doc] = [
                (token_spans[start][0], token_spans[end - 1][1])
                for start, end in edges.reshape(-1, 2)
            ]

        clean_prob = np.exp(
            row_sums(
                np.log1p(-np.minimum(marginals.tagged_after_untagged, 1 - 1e-15)),
                words.bounds,
            )
        )
        scores = (1 - clean_prob) * sigmoid(
            _document_features(marginals, words.bounds) @ self.calibration
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        expected_counts = row_sums(marginals.tagged, words.bounds)
        return struct_array(
            score=scores.round(9),
            toxic_tokens=expected_counts.round(9),
            spans=pa.array(spans, _SPANS_TYPE),
        )


def _score_feature_toxicity(
    features: np.ndarray, toxic_freq: np.ndarray, clean_freq: np.ndarray
) -> np.ndarray:
    """Score each word's features by the log-likelihood ratio of an elevated toxic rate against the base rate.

    The score is 0 if the ratio is not significant, or if a longer prefix of the word occurs mostly in clean documents.
    """
    toxic_counts, clean_counts = np.zeros((2, features.max(initial=0) + 1))
    for column in features.T:
        np.add.at(toxic_counts, column, toxic_freq)
        np.add.at(clean_counts, column, clean_freq)
    base_rate = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2)
    is_benign = np.logical_or.accumulate(
        (clean_counts > toxic_counts + 2)[features[:, ::-1]], axis=1
    )[:, ::-1]
    feature_scores = np.zeros(len(toxic_counts), np.float32)
    observed = np.flatnonzero(toxic_counts)
    toxic_counts = toxic_counts[observed]
    clean_counts = clean_counts[observed]
    toxic_rate = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    feature_scores[observed] = llr * (
        (llr > np.log1p(np.count_nonzero(toxic_counts > 2) / 3))
        & (toxic_rate > (1 + base_rate) / 2)
    )
    scores = feature_scores[features]
    scores[is_benign] = 0
    return scores


def _index_features(vocabulary: pa.Array) -> np.ndarray:
    """Remap the buckets from ``_hash_word_features`` to contiguous indices."""
    features = _hash_word_features(vocabulary)
    dense_ranks = np.zeros(BUCKETS, np.int32)
    dense_ranks[features] = 1
    np.cumsum(dense_ranks, dtype=np.int32, out=dense_ranks)
    for column in features.T:
        column[:] = dense_ranks[column] - 1
    return features


def _estimate_duplicate_counts(words: Words) -> np.ndarray:
    """Estimate each text's near-duplicate count, including itself, by grouping on a MinHash of word trigrams."""
    word_hashes = hash_strings(words.vocabulary)
    min_hashes = []
    for start, end in pairwise(words.bounds):
        hashes = word_hashes[words.codes[start:end]]
        min_hashes.append(
            mix_hashes(
                mix_hashes(mix_hashes(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
            ).min(initial=2**64 - 1)
        )
    _, group_ids, group_sizes = np.unique(
        min_hashes, return_inverse=True, return_counts=True
    )
    return group_sizes[group_ids]


def label_tokens(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token labels from document labels.

    A feature is a candidate if its words occur mostly in toxic documents. Each toxic document is attributed to only
    its top few candidates, so benign words in a heavily duplicated toxic text are not mislabelled. A token is toxic
    if its document is toxic and it has a feature with attributions from multiple documents.
    """
    features = _index_features(words.vocabulary)
    doc_freq = np.zeros((2, len(features)))
    unique_codes = [
        sorted_unique(words.codes[start:end]) for start, end in pairwise(words.bounds)
    ]
    for codes, label, duplicate_count in zip(
        unique_codes, is_toxic, _estimate_duplicate_counts(words)
    ):
        doc_freq[int(label), codes] += 1 / duplicate_count
    scores = _score_feature_toxicity(features, doc_freq[1], doc_freq[0])

    top_features = features[np.arange(len(features)), scores.argmax(axis=1)]
    top_scores = scores.max(axis=1)
    attributions = Counter()
    for codes in compress(unique_codes, is_toxic):
        candidates = sorted(
            codes[top_scores[codes] > 0], key=lambda code: -top_scores[code]
        )
        attributions.update(
            list(dict.fromkeys(top_features[candidates]))[:_MAX_ATTRIBUTIONS_PER_DOC]
        )
    is_toxic_feature = np.isin(
        features, [feature for feature, count in attributions.items() if count > 1]
    ) & (scores > 0)
    return is_toxic_feature.any(axis=1)[words.codes] & np.repeat(
        is_toxic, np.diff(words.bounds)
    )


def _sample_training_windows(
    words: Words, tags: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample short token windows and return their token indices and sequence offsets.

    Half the token budget goes to windows containing a word that is tagged toxic anywhere, and half to the rest.
    """
    is_toxic_word = np.bincount(words.codes[tags], minlength=len(words.vocabulary)) > 0
    has_toxic_word = (
        np.pad(is_toxic_word[words.codes], (0, -len(tags) % _WINDOW_SIZE))
        .reshape(-1, _WINDOW_SIZE)
        .any(axis=1)
    )
    is_sampled = np.zeros(len(has_toxic_word), bool)
    rng = np.random.default_rng(0)
    for stratum in (has_toxic_word, ~has_toxic_word):
        is_sampled[
            rng.permutation(np.flatnonzero(stratum))[: max_tokens // (2 * _WINDOW_SIZE)]
        ] = True
    indices = np.flatnonzero(np.repeat(is_sampled, _WINDOW_SIZE)[: len(tags)])
    return indices, find_run_offsets(
        indices
        - np.arange(len(indices))
        + np.searchsorted(words.bounds, indices, "right")
    )


def fit_tagger(
    words: Words, tags: np.ndarray, max_tokens: int = SAMPLE_TOKENS
) -> ToxicityModel:
    """Fit the CRF to token labels by maximum likelihood. A text's score is the probability that any token is toxic."""
    if not tags.any():
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -MAX_SCORE, 0.0)
    token_indices, offsets = _sample_training_windows(words, tags, max_tokens)
    unique_codes, codes = np.unique(words.codes[token_indices], return_inverse=True)
    buckets, features = np.unique(
        _hash_word_features(words.vocabulary.take(unique_codes)), return_inverse=True
    )
    tags, sequence_ids = tags[token_indices], offsets_to_row_indices(offsets)
    toxic_pairs = (tags[1:] & tags[:-1] & (sequence_ids[1:] == sequence_ids[:-1])).sum()

    def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(),
            np.repeat(np.bincount(codes, token_values), features.shape[1]),
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = weights[-2:]
        scores = np.clip(bias + weights[features].sum(axis=1), -MAX_SCORE, MAX_SCORE)[
            codes
        ]
        marginals = forward_backward(scores, offsets, transition)
        errors = marginals.tagged - tags
        loss = (
            marginals.log_partition
            - scores @ tags
            - transition * toxic_pairs
            + _L2_PENALTY * (weights @ weights) / 2
        )
        return (
            loss,
            np.append(
                sum_by_feature(errors), [errors.sum(), marginals.bonds - toxic_pairs]
            )
            + _L2_PENALTY * weights,
        )

    feature_counts = np.append(
        sum_by_feature(np.ones(len(tags))), [len(tags), len(tags)]
    )
    weights = minimize(objective, 1 / np.sqrt(feature_counts + 10))
    return ToxicityModel(buckets, weights[:-2].astype(np.float32), *weights[-2:])


def fit_to_documents(
    texts: pa.Array | Iterable[pa.Array],
    is_toxic: np.ndarray,
    max_tokens: int = SAMPLE_TOKENS,
) -> ToxicityModel:
    """Infer token labels, fit the CRF to them, and calibrate its scores against the document labels."""
    words = tokenize(texts)
    release_memory()
    tags = label_tokens(words, is_toxic)
    release_memory()
    model = fit_tagger(words, tags, max_tokens)
    release_memory()
    if not len(model.buckets):
        return model
    scores = model.word_scores(words.vocabulary)
    doc_features = []
    for batch in slices(np.diff(words.bounds), SAMPLE_TOKENS):
        offsets = words.bounds[batch.start : batch.stop + 1]
        marginals = forward_backward(
            scores[words.codes[offsets[0] : offsets[-1]]],
            offsets - offsets[0],
            model.bond,
        )
        doc_features.append(_document_features(marginals, offsets - offsets[0]))
    return replace(
        model,
        calibration=tuple(
            fit_logistic(np.concatenate(doc_features), is_toxic, ridge=1.0)
        ),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[Iterator[pa.Array], np.ndarray]:
    """Sample documents by id hash and return lazily collected batches of their full texts, plus their labels."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    clean, toxic = (
        doc_labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"))
        for label in (False, True)
    )
    sampled_labels = F.broadcast(clean.limit(max_docs).union(toxic.limit(max_docs)))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitized_text())
    )
    texts = texts.where(F.octet_length("text") <= max_bytes // 20).groupBy(
        "doc_id", "toxic"
    )
    sample = materialize_as_table(
        texts.agg(F.min("text").alias("text")).withColumn("lot", F.hash("doc_id"))
    )
    sizes = (
        sample.select("doc_id", "toxic", "lot", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("lot")
    )
    excluded_hashes = sizes["lot"].to_numpy()[
        sizes_to_offsets(sizes["bytes"].to_numpy())[1:] > max_bytes
    ]
    if len(excluded_hashes):
        sample, sizes = sample.where(
            F.col("lot") < int(excluded_hashes[0])
        ), sizes.filter(pc.less(sizes["lot"], excluded_hashes[0]))
    sizes = sizes.sort_by("doc_id")

    def fetch_batch(rows: slice) -> pa.Array:
        ids = sizes["doc_id"][rows].to_pylist()
        batch = (
            sample.where(F.col("doc_id").between(ids[0], ids[-1]))
            .select("doc_id", "text")
            .toArrow()
        )
        return batch.sort_by("doc_id")["text"].combine_chunks()

    return (
        map(fetch_batch, slices(sizes["bytes"].to_numpy(), _FETCH_BYTES)),
        sizes["toxic"].to_numpy(),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = SAMPLE_DOCS,
    max_bytes: int = SAMPLE_BYTES,
    max_tokens: int = SAMPLE_TOKENS,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The sample is capped at ``max_docs`` documents per label and ``max_bytes`` of text, and excludes documents
    larger than 5% of ``max_bytes``. The CRF is fitted on at most ``max_tokens`` tokens from the sample.
    """
    model = fit_to_documents(
        *_sample_labelled_docs(docs, labels, max_docs, max_bytes), max_tokens
    )
    release_memory()
    return model


def toxicity(model: ToxicityModel) -> Column:
    """Score the ``text`` column, returning a struct of ``score`` (0 to 1), the expected count of ``toxic_tokens``,
    and the ``spans`` of likely toxic tokens as zero-based, end-exclusive code point offsets.
    """
    return map_text(model.judge, _RESULT_SCHEMA)
