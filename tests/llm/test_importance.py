"""Test importance resampling weights against reference counts and samples against their expected probabilities."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotline.llm.corpus import assign_fold, read_documents, read_labels
from lotline.llm.importance import NUM_BUCKETS, gumbel_top_k, importance_resample
from lotline.llm.queries import quality_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_rows


def features(text: str) -> list:
    return [*words_of(text), *pairwise(words_of(text))]


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    texts = ["the cat sat", "The cat ran", "buy now buy NOW", "now"]
    raw_counts = Counter(f for text in texts for f in features(text))
    target_counts = Counter(features(texts[0]))

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + NUM_BUCKETS)
        return math.log(
            (target_counts[feature] + NUM_BUCKETS * raw_prob)
            / (target_counts.total() + NUM_BUCKETS)
            / raw_prob
        )

    docs = documents(spark, list(enumerate(texts)))
    actual = (
        importance_resample(docs, docs.where("doc_id = 0"), 0.5)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.log_weight for row in actual] == pytest.approx(
        [sum(map(log_ratio, features(t))) for t in texts]
    )
    assert [row.n_features for row in actual] == [5, 5, 7, 1]


@pytest.mark.parametrize("passage_words", [128, 10**6])
def test_weights_and_sample_match_reference_for_short_and_long_texts(
    spark, passage_words
):
    rng = random.Random(0)
    lengths = [0, 1, 9, 128, 129, 130, 777] * 6
    texts = [
        " ".join(rng.choices("abcde", [9 + n % 3, 9, 9, 9, 9], k=length))
        for n, length in enumerate(lengths)
    ]
    raw_counts, target_counts = (
        Counter(f for text in corpus for f in features(text))
        for corpus in (texts, texts[::3])
    )

    def likelihood_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + NUM_BUCKETS)
        return (
            (target_counts[feature] + NUM_BUCKETS * raw_prob)
            / (target_counts.total() + NUM_BUCKETS)
            / raw_prob
        )

    log_weights = []
    for words in map(words_of, texts):
        passage_weights = [1.0] * max(1, math.ceil(len(words) / passage_words))
        for n, word in enumerate(words):
            passage_weights[n * len(passage_weights) // len(words)] *= likelihood_ratio(
                word
            ) * (likelihood_ratio((words[n - 1], word)) if n else 1)
        log_weights.append(math.log(sum(passage_weights) / len(passage_weights)))
    hashes = [
        xxh64_intdigest(n.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42)) >> 12
        for n in range(len(texts))
    ]
    expected_order = sorted(
        range(len(texts)),
        key=lambda n: math.log(-math.log((hashes[n] + 0.5) / 2**52)) - log_weights[n],
    )

    docs = documents(spark, list(enumerate(texts)))
    actual = (
        importance_resample(
            docs, docs.where("doc_id % 3 = 0"), 0.5, passage_words=passage_words
        )
        .orderBy("draw")
        .collect()
    )
    assert [row.doc_id for row in actual if row.selected] == expected_order[:21]
    assert [row.log_weight for row in actual] == pytest.approx(
        [log_weights[n] for n in expected_order]
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    log_weight = F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    weights_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    baseline_ids, repartitioned_ids, reseeded_ids = (
        {row.doc_id for row in gumbel_top_k(df, 0.05, seed).where("selected").collect()}
        for df, seed in [
            (weights_df, 0),
            (weights_df.repartition(3), 0),
            (weights_df, 1),
        ]
    )
    assert (
        len(baseline_ids) == 2000 and baseline_ids == repartitioned_ids != reseeded_ids
    )
    assert sum(doc_id % 2 == 0 for doc_id in baseline_ids) / 2000 == pytest.approx(
        0.745, abs=0.03
    )


def test_selection_favors_high_quality_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    target_df = docs.join(
        labels.where((assign_fold(3) > 0) & (F.col("quality") == 1)),
        "doc_id",
        "left_semi",
    )
    high_quality_fraction = (
        labels.where(assign_fold(3) > 0).agg(F.avg("quality")).first()[0]
    )
    held_out_df = importance_resample(docs, target_df, high_quality_fraction).join(
        labels.where(assign_fold(3) == 0), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.85 and selection_rates[0] < 0.35


def test_job_returns_every_document(spark, sample_dir):
    rows = collect_rows(quality_sample(spark, sample_dir, share=0.8))
    assert sorted(row["draw"] for row in rows) == list(
        range(1, read_documents(spark, sample_dir).count() + 1)
    )
    assert sum(row["selected"] for row in rows) == round(0.8 * len(rows))


def test_handles_edge_case_rows_and_empty_target(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")])
    )
    rows = importance_resample(docs, docs.limit(0), 0.5).collect()
    assert len(rows) == 18 and sum(row.selected for row in rows) == 9
    assert [row.log_weight for row in rows] == pytest.approx([0] * 18, abs=1e-9)
