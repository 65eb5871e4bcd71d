"""Tests for exact deduplication and the heavy-hitter summaries it relies on."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lotline.llm.heavy_hitters import find_heavy_hitters, misra_gries
from lotline.llm.queries import exact_duplicate_groups
from lotline.llm.statements import EXACT_DUPLICATE_GROUPS
from lotline.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import measured

EDGE_CASE_ROWS = [
    (1, "Same"),
    (2, "sAME"),
    (2, "sAME"),
    (None, "same"),
    (None, "alone"),
]
EDGE_CASE_ROWS += [(3, None), (4, ""), (5, "É"), (6, "é")]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_exact_duplicate_groups_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_corpus_sql(
        exact_duplicate_groups(spark, data_dir), EXACT_DUPLICATE_GROUPS, data_dir
    )


def test_groups_and_digests_match_pairwise_comparison(spark, odd_corpus):
    normalized_texts = [(text or "").encode().lower() for text in EDGE_CASE_TEXTS]
    expected = []
    for doc_id, text in enumerate(normalized_texts):
        group_ids = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == text
        ]
        expected.append(
            (
                doc_id,
                max(group_ids),
                len(group_ids),
                doc_id == max(group_ids),
                sha256(text).hexdigest(),
            )
        )
    assert sorted(exact_duplicate_groups(spark, odd_corpus).collect()) == expected


def test_misra_gries_respects_size_and_error_bounds():
    values = np.random.default_rng(0).zipf(1.3, 450_000)
    summary, total_count = misra_gries(
        map(pa.array, np.array_split(values, 40)), counters=20
    )
    estimates = dict(zip(summary["key"].to_pylist(), summary["count"].to_pylist()))
    assert total_count == len(values) and len(estimates) <= 20
    assert all(
        true_count - total_count / 21 <= estimates.get(key, 0) <= true_count
        for key, true_count in Counter(values.tolist()).items()
    )


def test_heavy_hitters_are_exactly_the_keys_above_frequency_threshold(spark):
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") < 600, -2)
        .otherwise(F.col("id") % 700)
    )
    df = spark.range(3000, numPartitions=7).withColumn("key", key)
    heavy_hitters_df = find_heavy_hitters(df, "key", counters=9, last=F.max("id"))
    assert sorted(map(tuple, heavy_hitters_df.collect())) == [
        (-2, 400, 599),
        (-1, 1000, 2997),
    ]


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_handles_null_ids_and_duplicate_rows_for_any_summary_size(spark, counters):
    groups_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), counters
    )
    assert Counter(tuple(row)[:4] for row in groups_df.collect()) == Counter(
        [
            *[(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (None, 2, 4, False)],
            *[
                (None, None, 1, True),
                (3, 4, 2, False),
                (4, 4, 2, True),
                (5, 5, 1, True),
                (6, 6, 1, True),
            ],
        ]
    )


@pytest.mark.parametrize("counters", [1, 1000])
def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, counters):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.text, row.digest) for row in deduplicated_df.collect()
    ) == Counter(
        (doc_id, text, "extra")
        for doc_id, text in [(2, "sAME"), (None, "alone"), (4, ""), (5, "É"), (6, "é")]
    )


@pytest.mark.parametrize(
    ("filter_bytes", "share_moved"), [(skew.MAX_FILTER_BYTES, 0.2), (1, 1.2)]
)
def test_shuffles_only_duplicates_and_stays_correct_with_saturated_filter(
    spark, monkeypatch, filter_bytes, share_moved
):
    monkeypatch.setattr(skew, "MAX_FILTER_BYTES", filter_bytes)
    rows = [
        (doc_id, Random(doc_id % 380).randbytes(5_000).hex()) for doc_id in range(400)
    ]
    with measured(spark) as metrics:
        deduplicated_rows = (
            drop_exact_duplicates(documents(spark, rows), counters=3)
            .select("doc_id", "text")
            .collect()
        )
    assert sorted(deduplicated_rows) == rows[
        20:
    ] and metrics.bytes_shuffled < share_moved * sum(len(text) for _, text in rows)
