"""Test the language model against a dict-based reference and its compressed structures against plain arrays."""

import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.elias_fano import EliasFano
from lotline.llm.language_model import (
    DISCOUNT,
    LanguageModel,
    fit_language_model,
    score_documents,
)
from lotline.llm.ngram_trie import SYMBOL_BITS, NgramTrie
from lotline.llm.packets import decode_packet, encode_packets
from lotline.llm.queries import language_model_scores
from tests.llm.corpora import documents, assign_fold, with_conflicting_columns, words_of
from tests.support import assert_same_rows, collect_rows, read_table_rows

END_TOKEN = ""
INTEGER_STRATEGY = st.integers(0, 40) | st.integers(0, 2**63 - 1)


def extract_trigrams(text: str) -> list[tuple]:
    tokens = [END_TOKEN, END_TOKEN, *words_of(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_kneser_ney(training_texts: list[str]):
    """Return a reference Kneser-Ney scoring function that uses no hashing, sharding or quantization."""
    counts_by_context = defaultdict(Counter)
    for first, second, word in (
        trigram for text in training_texts for trigram in extract_trigrams(text)
    ):
        counts_by_context[second][word] += not counts_by_context[first, second][word]
        counts_by_context[first, second][word] += 1
        counts_by_context[None][word] += 1
    unigram_counts = counts_by_context[None]
    total = (
        unigram_counts.total()
        + sum(count == 1 for count in unigram_counts.values())
        + 1
    )

    def probability(first: str, second: str, word: str) -> float:
        prob = unigram_counts[word] / total
        for counts in filter(
            None, (counts_by_context[second], counts_by_context[first, second])
        ):
            prob = (
                max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * prob
            ) / counts.total()
        return prob * unigram_counts[word] / (unigram_counts[word] + 0.5)

    return lambda text: sum(
        math.log10(probability(*trigram)) for trigram in extract_trigrams(text)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(INTEGER_STRATEGY, max_size=200)
    | st.lists(st.integers(0, 90), max_size=200),
    st.lists(INTEGER_STRATEGY),
)
def test_elias_fano_indexing_and_successor_match_sorted_list(values, extra_queries):
    values, queries = sorted(values), values + extra_queries
    sequence = EliasFano.of(np.array(values, np.int64))
    assert sequence[np.arange(len(values))].tolist() == values
    index, is_equal = sequence.successor(np.array(queries, np.int64))
    assert list(zip(index, is_equal)) == [
        (bisect_left(values, query), query in values) for query in queries
    ]


def test_trie_is_compact_and_probabilities_sum_to_one():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.2, (3, 200_000)), 500)
    keys, counts = np.unique(
        (symbols[0] << SYMBOL_BITS | symbols[1]) << SYMBOL_BITS | symbols[2],
        return_counts=True,
    )
    trie = NgramTrie.from_arrays(NgramTrie.of(keys, counts, 3, 0.75).arrays())
    assert sum(array.nbytes for array in trie.arrays()) < 3.5 * len(keys)
    for context in [*(keys[::9000] >> SYMBOL_BITS), 777 << SYMBOL_BITS | 1]:
        continuation_keys = context << SYMBOL_BITS | np.arange(1, 501)
        assert trie.interpolate(
            continuation_keys, np.full(500, 1 / 500)
        ).sum() == pytest.approx(1, abs=0.03)


@given(
    st.lists(
        st.tuples(
            st.integers(0, 300), INTEGER_STRATEGY, st.integers(-(2**63), 2**63 - 1)
        ),
        max_size=50,
    )
)
def test_packet_encoding_round_trips(records):
    packets = encode_packets(*np.array(records, np.int64).reshape(-1, 3).T).to_pylist()
    decoded = [
        (row["part"], *record)
        for row in packets
        for record in decode_packet(row["packet"], 2).T.tolist()
    ]
    assert sorted(decoded) == sorted(records)


def test_scores_match_kneser_ney_reference_regardless_of_sharding(spark, tmp_path):
    rng = random.Random(0)
    words = ["the"] * 20 + [f"w{i}" for i in range(25)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(80))) for _ in range(120)]
    docs = documents(spark, list(enumerate(texts)))
    reference_score = reference_kneser_ney(texts[:100])
    unsharded_rows = collect_rows(
        score_documents(docs, fit_language_model(docs.where("doc_id < 100")))
    )
    for row in unsharded_rows:
        assert row["score"] == pytest.approx(
            reference_score(texts[row["doc_id"]]), abs=0.03 + 0.01 * row["n_tokens"]
        )

    sharded_model = fit_language_model(
        docs.where("doc_id < 100"), str(tmp_path / "my model"), shard_tokens=300
    )
    assert sharded_model.shards > 10
    assert_same_rows(
        score_documents(docs, LanguageModel(sharded_model.folder), shards_per_task=2),
        unsharded_rows,
    )
    with pytest.raises(FileExistsError):
        fit_language_model(docs, str(tmp_path / "my model"))

    multistage_model = fit_language_model(
        docs.where("doc_id < 100"), shard_tokens=100, fan_out=4
    )
    assert multistage_model.shards > 4**2 and multistage_model.widest_stretch > 4
    assert_same_rows(
        score_documents(docs, multistage_model, shards_per_task=1, fan_out=4),
        unsharded_rows,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_job_counts_tokens_exactly_and_beats_unigram_baseline_on_held_out_text(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tokens_by_doc = {
        doc["doc_id"]: [*words_of(doc["text"]), END_TOKEN]
        for doc in read_table_rows(data_dir, "documents")
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc
        if assign_fold(doc_id, 7) != 2
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": assign_fold(doc_id, 7) == 2,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        }
        for doc_id, doc_tokens in tokens_by_doc.items()
    ]
    rows = collect_rows(language_model_scores(spark, data_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(-math.inf < row["score"] < 0 for row in rows)
    if folder == "sample_dir":
        assert (
            np.median(
                [row["score"] - row["base_score"] for row in rows if row["held_out"]]
            )
            > 0
        )


def test_rows_are_scored_independently_and_gibberish_has_higher_perplexity(
    strained_spark,
):
    training_rows = [
        *[(1, "a b c")] * 5,
        (1, "a"),
        (None, "a b"),
        (None, "b"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(
            strained_spark, [*training_rows, (3, "a b c"), (4, "c b a"), (5, "x y z")]
        )
    )
    rows = score_documents(
        docs, fit_language_model(documents(strained_spark, training_rows))
    ).collect()
    expected_unique_rows = [
        (1, 2, 2),
        (None, 3, 3),
        (None, 2, 2),
        (2, 1, 1),
        (3, 4, 4),
        (4, 4, 4),
        (5, 4, 1),
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        [(1, 4, 4)] * 5 + expected_unique_rows
    )
    perplexity = {row.doc_id: row.perplexity for row in rows if row.n_tokens == 4}
    assert pytest.approx(perplexity[1]) == perplexity[3] < perplexity[4] < perplexity[5]
