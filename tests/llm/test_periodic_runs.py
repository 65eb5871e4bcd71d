"""Test Lyndon arrays and periodic runs against brute-force implementations of their definitions."""

import re
import time
from fractions import Fraction
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import queries
from lotline.llm.lyndon import (
    longest_common_extensions,
    find_runs,
    compute_lyndon_groups,
)
from lotline.llm.periodic_runs import collapse_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

REPEATS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 6)), max_size=6
)
SYMBOLS_STRATEGY = REPEATS_STRATEGY.map(
    lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats]
)


def reference_runs(
    words: list, min_words: int = 24, min_exponent: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run. Periods are tried in ascending order, so each span keeps its smallest."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        match_bounds = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in match_bounds[
            np.diff(match_bounds)[:, 0] + period
            >= max(min_words, min_exponent * period)
        ].tolist():
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_report(doc_id: int | None, words: list[str]) -> dict:
    runs = reference_runs(words)
    start, length, period = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=(None,) * 3
    )
    return {
        **{
            "doc_id": doc_id,
            "n_runs": len(runs),
            "start": start,
            "length": length,
            "period": period,
        },
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            "".join(",".join(map(str, run)) + "\n" for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": sha256(collapsed(words, runs).encode()).hexdigest(),
    }


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(SYMBOLS_STRATEGY)
def test_lyndon_groups_give_lengths_and_ranks_of_longest_lyndon_words(symbols):
    def is_lyndon(word: list) -> bool:
        return all(word < word[start:] for start in range(1, len(word)))

    prefixes = [
        [symbols[start : end + 1] for end in range(start, len(symbols))]
        for start in range(len(symbols))
    ]
    longest_words = [max(filter(is_lyndon, words), key=len) for words in prefixes]
    lengths, groups = compute_lyndon_groups(np.array(symbols, int))
    assert lengths.tolist() == list(map(len, longest_words))
    assert groups.tolist() == [
        sum(other < word for other in longest_words) for word in longest_words
    ]


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.sampled_from([0, 1, 30, 10**6]))
def test_longest_common_extensions_are_exact_for_any_direct_comparison_limit(
    symbols, direct_limit
):
    left_starts, right_starts = np.triu_indices(len(symbols) + 1, 1)
    expected = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(left_starts, right_starts)
    ]
    assert (
        longest_common_extensions(
            np.array(symbols, int), left_starts, right_starts, direct_limit
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.integers(1, 9), st.integers(2, 4))
def test_find_runs_matches_reference(symbols, min_length, min_exponent):
    runs = find_runs(np.array(symbols, int), min_length, min_exponent).tolist()
    assert [
        (start, length, period) for start, period, length in runs
    ] == reference_runs(symbols, min_length, min_exponent)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SYMBOLS_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 24),
    st.integers(2, 4),
)
def test_runs_are_not_lost_or_merged_across_texts(texts, min_words, min_exponent):
    texts = [["aAb"[symbol] for symbol in symbols] for symbols in texts]
    for words, actual in zip(
        texts,
        collapse_runs(
            pa.array(map(" ".join, texts)), min_words, min_exponent
        ).to_pylist(),
    ):
        runs = reference_runs(words, min_words, min_exponent)
        assert (
            [tuple(run.values()) for run in actual["runs"]],
            actual["collapsed"],
        ) == (runs, collapsed(words, runs))


def test_long_single_word_repetition_is_one_run():
    (actual,) = collapse_runs(pa.array(["stop " + "again " * 500_000])).to_pylist()
    assert actual == {
        "runs": [{"start": 1, "length": 500_000, "period": 1}],
        "collapsed": "stop again",
    }


def test_long_nested_runs_avoid_quadratic_time():
    repeats, start_time = 60_000, time.process_time()
    (actual,) = collapse_runs(pa.array([("ha " * repeats + "ho ") * 4])).to_pylist()
    first_run, *other_runs = [(n * (repeats + 1), repeats, 1) for n in range(4)]
    assert [tuple(run.values()) for run in actual["runs"]] == [
        first_run,
        (0, 4 * (repeats + 1), repeats + 1),
        *other_runs,
    ]
    assert actual["collapsed"] == "ha ho" and time.process_time() - start_time < 20


def test_report_matches_reference_on_edge_case_rows(spark):
    fibonacci = ["a ", "a b "]
    for _ in range(14):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    nested_text = ("ha " * 25 + "ho\n") * 4
    tied_text = "a b " * 12 + "stop " + "c d e " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci[-1],
        nested_text,
        tied_text,
        "go " * 23,
        "go " * 24,
        (generate_text(3, 700) + "\t") * 3,
    ]
    rows = [*enumerate(texts), (0, tied_text), (0, tied_text), (None, nested_text)]
    report_df = queries.summarize_periodic_runs(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        report_df,
        [
            reference_report(doc_id, split_on_ascii_whitespace(text))
            for doc_id, text in rows
        ],
    )
