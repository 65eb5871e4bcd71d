"""Test PII detection: patterns against reference regexes and the semi-Markov CRF against exhaustive enumeration.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import pii
from lotline.llm.pii import fit_to_examples, masked, detect_pii
from lotline.llm.pii_examples import made_up_examples
from lotline.llm.pii_patterns import find_pattern_spans
from lotline.llm.pii_segments import MAX_SEGMENT_TOKENS, Segments
from lotline.llm.queries import personal_data_spans
from lotline.llm.semi_markov import Lattice, SemiMarkovModel, forward_backward
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int("0246813579"[int(d)] if pos % 2 else d)
            for pos, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"a.@_-+ (é0",
    "b.c",
    "a@b.c",
    "1.2",
    ".255",
    "256.",
    "4242 4242",
    "4242424242424242",
    "+1 555",
]


def reference_spans(text: str) -> list[tuple]:
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def enumerate_segmentations(spans: list[tuple], num_labels: int, min_start: int = 0):
    yield []
    for row, (start, end) in enumerate(spans):
        if start >= min_start:
            yield from (
                [(row, label), *rest]
                for rest in enumerate_segmentations(spans, num_labels, end)
                for label in range(num_labels)
            )


@pytest.fixture(scope="module")
def model():
    return fit_to_examples(
        made_up_examples([generate_text(seed, 80) for seed in range(40)], 2000)
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_alphanumeric_runs_avoid_quadratic_time():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "7" * 500_000 + " " + "0" * 9000 + ".1.2.3"
        )[0][0]
        == "ip"
    )


@pytest.mark.parametrize("seed", range(8))
def test_decoding_and_marginals_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for end in range(1, 7)
        for start in range(max(0, end - 3), end)
        if rng.random() < 0.8
    ]
    scores = rng.normal(-1, 2, (len(spans), 2))
    transitions = rng.normal(0, 1.5, (2, 2))
    paths = list(enumerate_segmentations(spans, 2))
    path_weights = []
    segment_mass = np.zeros_like(scores)
    transition_mass = np.zeros((2, 2))
    for path in paths:
        label_pairs = [
            (a[1], b[1])
            for a, b in zip(path, path[1:])
            if spans[a[0]][1] == spans[b[0]][0]
        ]
        path_weights.append(
            np.exp(
                sum(scores[segment] for segment in path)
                + sum(transitions[pair] for pair in label_pairs)
            )
        )
        for mass, indices in ((segment_mass, path), (transition_mass, label_pairs)):
            for index in indices:
                mass[index] += path_weights[-1]

    crf = SemiMarkovModel(
        {(0, row): row for row in range(len(spans))}, scores, transitions
    )
    best_path = crf.decode(Lattice(6, spans, [(row,) for row in range(len(spans))]))
    assert best_path == [
        (*spans[row], label) for row, label in paths[np.argmax(path_weights)]
    ]
    results = forward_backward(
        np.array([(0, *span) for span in spans]), np.exp(scores), transitions
    )
    for actual, expected in zip(
        results,
        (
            np.log(sum(path_weights)),
            segment_mass / sum(path_weights),
            transition_mass / sum(path_weights),
        ),
    ):
        assert actual == pytest.approx(expected)


def test_tags_held_out_examples_with_high_precision_and_recall(model):
    examples = made_up_examples(
        [generate_text(seed, 80) for seed in range(100, 140)], 800, seed=1
    )
    expected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (i, *span) for i, (text, _) in enumerate(examples) for span in model.tag(text)
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_training_passages_are_sampled_throughout_each_text(spark, monkeypatch):
    monkeypatch.setattr(pii, "made_up_examples", lambda contexts, count: contexts)
    monkeypatch.setattr(pii, "fit_to_examples", lambda contexts: contexts)
    passages = pii.fit_pii_model(
        documents(spark, [(n, "a" * 100 + "b" * 100 + "c" * 100) for n in range(60)]),
        1,
        60,
        10,
    )
    assert {"a" * 10, "b" * 10, "c" * 10} <= set(passages) and set(
        map(len, passages)
    ) == {10}


@pytest.mark.parametrize(
    "cue, name",
    [
        ("Dear", "John Smith"),
        ("Herr", "Hans Meier"),
        ("Frau", "Anna Schmidt"),
        ("Mme", "Marie Curie"),
        ("Dr.", "Smith"),
        ("Mr.", "Li Wei"),
        ("Mr.", "John F. Kennet"),
        ("Prof.", "Łucja Żak"),
    ],
)
def test_masks_name_after_salutation_or_title(model, cue, name):
    assert model.mask(pa.array([f"{cue} {name}, thank you."])).to_pylist() == [
        f"{cue} <NAME>, thank you."
    ]


def test_learns_plain_word_entity_type_up_to_max_segment_length():
    phrase = "one two three four five six seven eight"
    examples = [
        (f"say {phrase} {generate_text(seed, 6)}", [("phrase", 4, 4 + len(phrase))])
        for seed in range(30)
    ]
    assert fit_to_examples(examples).mask(
        pa.array([f"say {phrase} now"])
    ).to_pylist() == ["say <PHRASE> now"]


@pytest.mark.parametrize("start, end", [(6, 15), (5, 14), (0, 29)])
def test_training_rejects_misaligned_or_oversized_spans(start, end):
    with pytest.raises(ValueError, match="whole tokens"):
        fit_to_examples([("Dear John Smith 1 2 3 4 5 6 7", [("name", start, end)])] * 2)


@pytest.mark.parametrize("noise", [0, 1])
def test_tagging_matches_full_lattice_decoding(model, noise):
    weights = model.field.weights + np.random.default_rng(0).normal(
        0, noise, model.field.weights.shape
    )
    crf = SemiMarkovModel(model.field.index, weights, model.field.transitions)
    text = " é😀 ".join(
        text for text, _ in made_up_examples([generate_text(7, 80)], 200, seed=3)
    )
    tokens = [token.span() for token in re.finditer(r"(?:[+(](?=[0-9]))?[^\W_]+", text)]
    (lattice,) = pii._build_lattices(Segments(pa.array([text])))
    assert len(np.unique(lattice.places, axis=0)) == sum(
        len(tokens) - extra_tokens for extra_tokens in range(MAX_SEGMENT_TOKENS)
    )
    expected = [
        (model.kinds[label], tokens[start][0], tokens[end - 1][1])
        for start, end, label in crf.decode(lattice)
    ]
    assert expected and pii.PiiModel(crf, model.kinds).tag(text) == expected


def test_spans_are_independent_of_other_rows_and_block_size(model, monkeypatch):
    examples = made_up_examples([generate_text(7, 80)], 60, seed=2)
    texts = [
        *(text for text, _ in examples),
        "Dear",
        "",
        "Dr. John",
        "Smith 😀 +",
        "1 (212) 555-0188",
        "...",
    ]
    per_row_results = [model.find(pa.array([text])).to_pylist()[0] for text in texts]
    monkeypatch.setattr(pii, "_BLOCK_TOKENS", 5)
    assert model.find(pa.array(["left out", *texts])[1:]).to_pylist() == per_row_results


def test_masks_pii_in_handwritten_examples(spark, model):
    cases = {
        "😀 Write to ana.r@mail.example.org or ana at example dot org today.": "😀 Write to <EMAIL> or <EMAIL> today.",
        "Ask Dr. Irene Valcor on (212) 555-0188, or +44 20 7946 0000.": "Ask Dr. <NAME> on <PHONE>, or <PHONE>.",
        "She lives at 12 Alder Road and has SSN 078-05-1120.": "She lives at <ADDRESS> and has SSN <ID_NUMBER>.",
        "from 10.2.3.4 4242424242424242 paid": "from <IP> <CARD> paid",
        "4242424242424242@example.org": "<EMAIL>",
        'token = "0f3a9c1d2b4e5f60718293a4b5c6d7e8f9012345"': 'token = "<SECRET>"',
    }
    non_pii_texts = [
        "On 2024-03-15, Version 2.0 of the General Public License cost $1,250.00 for 36 kg.",
        *EDGE_CASE_TEXTS,
    ]
    cases |= {text: text for text in non_pii_texts}
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    rows = docs.select(
        "text", masked(model).alias("masked"), detect_pii(model).alias("found")
    ).collect()
    assert (
        len(rows) == 2 * len(cases) and {row.text: row.masked for row in rows} == cases
    )
    assert all(set(row.found.certain) <= set(row.found.spans) for row in rows)


def test_job_keeps_all_pattern_spans_and_adds_few_model_spans(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(personal_data_spans(spark, sample_dir))
    num_docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{entity_type}"] for entity_type in REFERENCE_DETECTORS] == [
            sum(span[0] == entity_type for span in spans)
            for entity_type in REFERENCE_DETECTORS
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        num_docs_with_extra_spans += row["spans"] != ",".join(serialized_spans)
    assert 0 < num_docs_with_extra_spans < 0.02 * len(rows)
