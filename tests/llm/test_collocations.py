"""Tests for phrase counts and collocations against a brute-force Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.llm import queries
from lotline.llm.collocations import find_collocations, score_phrases
from lotline.llm.multikey_sort import find_frequent_prefixes
from lotline.llm.phrase_counts import (
    SHARD_BYTES,
    count_frequent_phrases,
    partition_suffixes,
)
from lotline.llm.statements import TOP_COLLOCATIONS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame


def make_language_df(spark, rows: list[tuple]):
    return frame(
        spark,
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in rows],
    )


def count_ngrams(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(
    rows: list[tuple], per_language: int, min_count: int
) -> list[tuple]:
    counts, scored_by_lang = count_ngrams(rows), {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            row = (
                " ".join(words),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
            scored_by_lang.setdefault(lang, []).append(row)
    for phrases in scored_by_lang.values():
        phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return sorted(
        (lang, rank, *row)
        for lang in scored_by_lang
        for rank, row in enumerate(scored_by_lang[lang][:per_language], 1)
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *"aAbcÉé😀\uffff\x00",
        "new york",
        "new york city",
        "a\xa0b",
        *".,;:!?\n\x0b\x0c\r\t",
        *" " * 9,
    ]
    rows = [
        (
            rng.choice(["en", "", None, "und", "a b"]),
            " ".join(rng.choices(fragments, k=150)),
        )
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:3],
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("wordless", " . "),
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(1, 3), max_size=4), st.integers(1, 3))),
    st.integers(1, 6),
)
def test_frequent_prefixes_match_brute_force_counts(suffixes, min_count):
    words = np.array([word for suffix, _ in suffixes for word in (*suffix, 0)], int)
    offsets = np.cumsum([0, *(len(suffix) + 1 for suffix, _ in suffixes)])[:-1]
    prefixes = find_frequent_prefixes(
        words, offsets, np.array([weight for _, weight in suffixes]), 0, min_count
    )
    counts = Counter(
        tuple(suffix[: n + 1])
        for suffix, weight in suffixes
        for n in [*range(len(suffix))] * weight
    )
    expected = sorted(
        (phrase, count) for phrase, count in counts.items() if count >= min_count
    )
    assert (
        sorted(
            (tuple(words[start : start + length]), count)
            for start, length, count in zip(*prefixes)
        )
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1_000])
def test_phrase_counts_are_exact_regardless_of_hot_prefixes(spark, shard_bytes):
    rows = make_edge_case_rows()
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_ngrams(rows, 5).items()
        if count >= 2
    ]
    counts_df = count_frequent_phrases(
        make_language_df(spark, rows).repartition(3), 2, 5, shard_bytes
    )
    assert sorted(counts_df.collect()) == sorted(expected)


def test_collocations_match_reference_on_edge_cases(strained_spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_language_df(strained_spark, rows)
    ).withColumn("phrase", F.lit(1))
    assert sorted(
        find_collocations(docs_df, per_language=40, min_count=3).collect()
    ) == reference_collocations(rows, 40, 3)


def test_top_collocations_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.top_collocations(spark, sample_dir), TOP_COLLOCATIONS, sample_dir
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [
        ("en", "a", large_count + 3),
        ("en", "b", large_count + 1),
        ("en", "a b", large_count + 1),
        ("en", "a b a", large_count // 2),
    ]
    scores_df = score_phrases(
        spark.createDataFrame(
            [*counts, ("en", "b a", large_count // 2)], ["lang", "phrase", "count"]
        )
    )
    assert {row.phrase: row.score for row in scores_df.collect()} == {
        "a b": 999_999,
        "a b a": 499_999,
    }


def test_hot_bigram_prefix_does_not_skew_shards(spark):
    rows = [
        ("en", " ".join(f"of the {word}" for word in generate_text(seed, 300).split()))
        for seed in range(100)
    ]
    partitioned_df = partition_suffixes(
        make_language_df(spark, rows), shard_bytes=20_000
    )
    shard_sizes = [
        size
        for *_, size in partitioned_df.groupBy("leading", "shard")
        .agg(F.sum(F.size("weights")))
        .collect()
    ]
    assert max(shard_sizes) < 0.1 * sum(shard_sizes)
