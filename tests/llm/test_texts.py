"""Tests for word tokenization and hashing, checked against a regex reference tokenizer."""

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lotline.llm.texts import hash_words, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TEXTS_STRATEGY = st.lists(
    st.text("aAbé\x00\x08\x0e\xa0 \t\r", max_size=60) | st.text(),
    min_size=1,
    max_size=8,
)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_hashes_are_equal_iff_words_are_equal(kind, texts):
    column = pa.array(["skipped", *texts], kind)[1:]
    words = [word for text in texts for word in words_of(text)]
    (hashes, offsets), tokens = hash_words(column), split_words(column)
    assert (
        offsets.tolist()
        == tokens.bounds.tolist()
        == [0, *accumulate(len(words_of(text)) for text in texts)]
    )
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == words
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_similar_words_have_distinct_uniformly_distributed_hashes():
    blocks = ["aaaaaaaa", "aaaaaaab", "baaaaaaa", "\0" * 8]
    words = {
        "".join(parts)[:length]
        for parts in product(blocks, repeat=5)
        for length in range(1, 41)
    }
    words |= {
        f"{number}{suffix}"
        for number in range(100_000)
        for suffix in ("", "th-anniversary")
    }
    hashes, _ = hash_words(pa.array(words, pa.string()))
    assert len(set(hashes.tolist())) == len(words)
    assert np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(
        axis=0
    ) == pytest.approx(0.5, abs=0.01)
