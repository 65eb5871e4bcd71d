"""Test longest previous factors and passage deduplication against brute-force Python references."""

import random
import re
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import queries
from lotline.llm.arrays import sizes_to_offsets
from lotline.llm.fragments import find_fragments, fragment_width
from lotline.llm.passage_dedup import remove_repeated_passages
from lotline.llm.previous_factors import longest_previous_factors
from lotline.llm.statements import REPEATED_PASSAGES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


def reference_passage_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in sorted(
        encoded, key=lambda row: (row[0] is None, row[0], crc32(row[1]))
    ):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sorted(results, key=repr)


def run_passage_dedup(docs, **options) -> list[tuple]:
    rows = remove_repeated_passages(docs, **options).collect()
    return sorted(
        ((*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in rows),
        key=repr,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70).map(bytes), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    suffixes = [text[start:] for start in range(len(text))]
    rows = np.array(
        [list(suffix.ljust(len(text), b"\0")) for suffix in suffixes], np.uint8
    )
    lcp_lengths = [
        [len(commonprefix([suffix, other])) for other in suffixes[:n]]
        for n, suffix in enumerate(suffixes)
    ]
    expected = [
        max((length for length in lengths if length >= min_length), default=0)
        for lengths in lcp_lengths
    ]
    assert (
        longest_previous_factors(rows, np.arange(len(text), 0, -1), min_length).tolist()
        == expected
    )


@pytest.mark.parametrize("window", [8, 30, 100])
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(window):
    texts = [
        text.encode()
        for text in (
            "",
            generate_text(1, 9000),
            "short",
            "ab" * 200,
            generate_text(1, 9000)[7:],
            "x" * window,
            "",
        )
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    anchors = {}
    starts = []
    for fragment_start, length, anchor in zip(
        *find_fragments(np.frombuffer(data, np.uint8), offsets, window)
    ):
        assert length <= fragment_width(window)
        for start in range(fragment_start, fragment_start + length - window + 1):
            assert anchors.setdefault(data[start : start + window], anchor) == anchor
            starts.append(start)
    assert starts == [
        start
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end - window + 1)
    ]


def test_removes_repeats_of_at_least_100_bytes_and_keeps_first_occurrence(spark):
    passage = generate_text(5, 40)[:100]
    rows = [
        (3, f"<{passage}>"),
        (2, f"[{passage}]"),
        (4, passage[:99]),
        (5, passage[99:] + "]"),
        (6, passage),
    ]
    removed_spans = {
        row[0]: row[2] for row in run_passage_dedup(documents(spark, rows))
    }
    assert removed_spans == {2: [], 3: [(1, 101)], 4: [], 5: [], 6: [(0, 100)]}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9_000, "crowd": 3},
        {"block_bytes": 3_000, "crowd": 3, "fan_out": 4},
        {"min_bytes": 9, "crowd": 40},
    ],
)
def test_matches_reference_on_edge_case_rows(strained_spark, options):
    rng = random.Random(0)
    source = generate_text(2, 400) + "é" * 90 + "\0" * 130 + "abc" * 70
    snippets = [
        source[start : start + rng.randint(60, 260)]
        for start in rng.choices(range(len(source)), k=40)
    ]
    rows = [
        (
            rng.randint(-90, 90),
            generate_text(n, n % 9).join(rng.choices(snippets, k=n % 5)),
        )
        for n in range(150)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        *rows[:9],
        (None, source),
        (None, source[50:]),
        (2**63 - 2, source),
    ]
    docs = with_conflicting_columns(documents(strained_spark, rows))
    assert run_passage_dedup(docs, **options) == reference_passage_dedup(
        rows, options.get("min_bytes", 100)
    )


def test_matches_reference_with_shared_boilerplate_and_many_duplicates(spark):
    rows = [
        (
            n,
            generate_text(n if n % 3 else 0, 25).replace(
                " ", f" {generate_text(-1, 30)} ", 1
            ),
        )
        for n in range(1500)
    ]
    assert run_passage_dedup(
        documents(spark, rows), block_bytes=20_000, crowd=100
    ) == reference_passage_dedup(rows, 100)


def test_text_shuffle_is_reused_across_all_three_passes(spark, odd_corpus):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.001")
    assert_matches_corpus_sql(
        queries.repeated_passages(spark, data_dir), REPEATED_PASSAGES, data_dir
    )
