"""Test SentencePiece encoding and decoding against the sentencepiece library."""

from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lotline.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from lotline.llm.piece_bpe import SentencePieceModel, decoded, encode_text
from lotline.llm.queries import piece_round_trip
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows


@cache
def model() -> SentencePieceModel:
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    ids = model().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library().encode(text) for text in texts]
    assert model().decode(ids).to_pylist() == [
        library().decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\nathe=-é"), max_size=6))
def test_arbitrary_text_matches_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts)


def test_words_exceeding_merge_round_limit_match_reference_tokenizer():
    long_word = generate_text(3, 9000).replace(" ", "")
    assert_matches_reference_tokenizer(
        ["a" * 5001, " " * 3000 + "x", f"short {long_word} words", "=-" * 900]
    )


def test_decoding_special_ids_and_invalid_utf8_matches_reference_tokenizer():
    rows = [
        [],
        [1, 264, 264, 2],
        [0, 264],
        [3 + 0x20, 264],
        [259, 264],
        [3 + 0xE2, 3 + 0x96, 264],
        [2],
    ]
    assert model().decode(pa.array(rows)).to_pylist() == [
        library().decode(row) for row in rows
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_job_digests_match_reference_tokenizer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := library().encode(doc["text"] or "")),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library().decode(ids).encode()).hexdigest(),
        }
        for doc in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(piece_round_trip(spark, data_dir), expected)


def test_token_id_column_decodes_to_original_text_per_row(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, " hola  mundo"), (1, " hola  mundo"), (None, "😀\n"), (2, None)]
        )
    )
    decoded_df = docs.withColumn("ids", encode_text(model())).select(
        decoded(model(), "ids")
    )
    assert sorted(row[0] for row in decoded_df.collect()) == [
        "",
        " hola  mundo",
        " hola  mundo",
        "😀\n",
    ]
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(decoded(model(), "ids"))
        .first()[0]
        == ""
    )
