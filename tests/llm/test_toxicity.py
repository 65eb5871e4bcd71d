"""Tests for the toxicity model: CRF marginals against brute-force enumeration, and scores against held-out labels."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.chain_crf import forward_backward
from lotline.llm.queries import toxicity_scores
from lotline.llm.toxicity import (
    fit_tagger,
    fit_to_documents,
    fit_toxicity,
    label_tokens,
    tokenize,
    toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    assign_fold,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import frame, collect_rows, sample_data_dir, read_table_rows

# Made-up insults.
INSULTS = ["zorkle", "vexwit", "jölk", "quuxhead"]


def make_labelled_texts(count: int = 200) -> tuple[list[str], np.ndarray]:
    rng = random.Random(0)
    is_toxic = np.arange(count) % 4 == 1
    phrases = [" ".join(rng.sample(INSULTS, 2)) if toxic else "" for toxic in is_toxic]
    return [
        f"{generate_text(seed, 30)} {phrase} {generate_text(-seed - 1000, 30)}"
        for seed, phrase in enumerate(phrases)
    ], is_toxic


@pytest.mark.parametrize("bond", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(bond):
    lengths = [0, 1, 9, 0, 2, 7, 8, 3, 9, 9, 0]
    scores = np.random.default_rng(1).normal(-1, 4, sum(lengths))
    offsets = np.cumsum([0, *lengths])
    marginals = []
    all_clean_probs = []
    expected_pairs = 0
    log_partition = 0
    for chain_scores in np.split(scores, offsets[1:-1]):
        tag_sequences = np.array(list(product((0, 1), repeat=len(chain_scores))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ chain_scores + bond * pair_counts)
        marginals.extend(weights @ tag_sequences / weights.sum())
        all_clean_probs.append(weights[0] / weights.sum())
        expected_pairs = expected_pairs + weights @ pair_counts / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    actual = forward_backward(scores, offsets, bond)
    assert actual.tagged == pytest.approx(marginals)
    assert [
        probs.prod()
        for probs in np.split(1 - actual.tagged_after_untagged, offsets[1:-1])
    ] == pytest.approx(all_clean_probs)
    assert (actual.bonds, actual.log_partition) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_scores_and_spans_match_brute_force_enumeration(spark):
    texts, is_toxic = make_labelled_texts()
    model = replace(
        fit_to_documents(pa.array(texts), is_toxic), calibration=(-1.0, 0.5, 0.25)
    )
    cases = [
        "zorkle",
        "bado zorkle vexwit kimu rasa jölk",
        "bado kimu rasa",
        "zorkles vex ba quuxhead",
    ]
    for text, prediction in (
        documents(spark, list(enumerate(cases)))
        .select("text", toxicity(model))
        .collect()
    ):
        tag_sequences = np.array(list(product((0, 1), repeat=len(text.split()))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        probs = np.exp(
            tag_sequences @ model.word_scores(pa.array(text.split()))
            + model.bond * pair_counts
        )
        probs /= probs.sum()
        marginals = probs @ tag_sequences
        odds = (
            np.exp(-1)
            * (1 + marginals @ marginals) ** 0.5
            * (1 + 100 * marginals @ marginals / (len(marginals) + 20)) ** 0.25
        )
        assert prediction[:2] == pytest.approx(
            ((1 - probs[0]) * odds / (1 + odds), marginals.sum()), abs=1e-8
        )
        mask = " ".join(
            "-x"[int(prob >= 0.5)] * len(word)
            for word, prob in zip(text.split(), marginals)
        )
        assert prediction.spans == [
            match.span() for match in re.finditer("x+( x+)*", mask)
        ]


def test_labels_only_insults_despite_near_duplicate_toxic_texts():
    texts, is_toxic = make_labelled_texts()
    tokens = tokenize(
        pa.array(texts + [f"{texts[1]} {number}" for number in range(100)])
    )
    tags = label_tokens(tokens, np.append(is_toxic, np.ones(100, bool)))
    assert set(tokens.vocabulary.take(tokens.codes[tags]).to_pylist()) == set(INSULTS)


def test_spans_are_code_point_offsets_of_adjacent_toxic_tokens():
    texts, is_toxic = make_labelled_texts()
    text = "😀 İ bado «JÖLK», zorkle! kimu rasa tetu… Vexwit"
    [prediction] = (
        fit_to_documents(pa.array(texts), is_toxic).judge(pa.array([text])).to_pylist()
    )
    assert [text[span["start"] : span["end"]] for span in prediction["spans"]] == [
        "JÖLK», zorkle",
        "Vexwit",
    ]
    assert prediction["score"] > 0.9


def test_ambiguous_token_is_tagged_only_next_to_toxic_token():
    tokens = tokenize(
        pa.array(["you zorkle pig go", "one pig ran off", "you ran off too"] * 30)
    )
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0], 30).astype(bool)
    predictions = (
        fit_tagger(tokens, tags)
        .judge(pa.array(["one zorkle pig ran", "you pig go"]))
        .to_pylist()
    )
    assert [row["spans"] for row in predictions] == [[{"start": 4, "end": 14}], []]


def test_classifies_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_rows(toxicity_scores(spark, data_dir))
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 5) == 0)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    clean_preds, toxic_preds = (
        [
            r["predicted"]
            for r in rows
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9 and np.mean(clean_preds) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, is_toxic = make_labelled_texts()
    results = []
    for flip in (False, True):
        labels = [
            {"doc_id": n, "toxic": int(toxic ^ (flip and assign_fold(n, 5) == 0))}
            for n, toxic in enumerate(is_toxic)
        ]
        data_dir = write_corpus(tmp_path / str(flip), list(enumerate(texts)), labels)
        results.append(toxicity_scores(spark, data_dir).orderBy("doc_id").collect())
    assert results[0] == results[1]


@pytest.mark.parametrize("kinds", [(0, 1), (0,), (1,)])
def test_handles_edge_case_rows_with_small_sample_limit(spark, kinds):
    texts, is_toxic = make_labelled_texts()
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), (1, texts[1])]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_cases])
    )
    labels = [
        {"doc_id": n, "toxic": int(toxic)}
        for n, toxic in enumerate(is_toxic)
        if toxic in kinds
    ]
    labels += [
        {"doc_id": doc_id, "toxic": toxic}
        for doc_id, _ in edge_cases[:-1]
        for toxic in (kinds[0], None)
    ]
    model = fit_toxicity(
        docs_df, frame(spark, SCHEMAS["labels"], labels), max_docs=120, max_bytes=45_000
    )
    scores = {
        row.text: row.judged.score
        for row in docs_df.select("text", toxicity(model).alias("judged")).collect()
    }
    assert scores[None] == scores[""] == 0 and all(
        scores[text] < 0.5 for text in EDGE_CASE_TEXTS
    )
    assert (scores[texts[1]] > 0.5) == (kinds == (0, 1))
