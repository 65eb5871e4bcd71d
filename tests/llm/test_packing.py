"""Test sequence packing: token IDs against the tokenizers library and bin completion against exhaustive search."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm.bin_completion import (
    best_fit_decreasing,
    branch_and_bound,
    bin_count_lower_bound,
)
from lotline.llm.byte_bpe import BroadcastTokenizer
from lotline.llm.corpus import BYTE_BPE_FILE, resolve_tokenizer_path
from lotline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from lotline.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows


@cache
def library(name: str = BYTE_BPE_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_eos(text: str | None) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, 0]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*bins[:index], load + length, *bins[index + 1 :])))
            for bins in states
            for index, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def count_gapless_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9)
    | st.lists(st.integers(6, 16), min_size=6, max_size=11)
)
def test_branch_and_bound_finds_optimal_packing(lengths):
    bins = branch_and_bound(best_fit_decreasing(lengths, 30), 30, steps=10**6)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == optimal_bin_count(lengths, 30)
    )


def test_branch_and_bound_improves_on_best_fit_or_falls_back_to_it():
    lengths = [51, 27, 26, 23, 23] * 6
    incumbent = best_fit_decreasing(lengths, 100)
    assert (len(incumbent), len(branch_and_bound(incumbent, 100, steps=1000))) == (
        11,
        9,
    )
    for steps in range(60):
        bins = branch_and_bound(incumbent, 100, steps)
        assert len(bins) <= 11 and sorted(
            length for items in bins for length in items
        ) == sorted(lengths)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = BroadcastTokenizer.load(spark, resolve_tokenizer_path(name))
    multiscript_text = "".join(
        f"a{chr(codepoint)}'s  {chr(codepoint)}1\n" for codepoint in range(1, 0xD800, 7)
    )
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        multiscript_text,
        " " * 1_100_000 + "x",
    ]:
        assert (
            tokenizer.encode(text).tolist()
            == library(name).encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_job_packs_all_tokens_into_minimum_number_of_sequences(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = np.array(encode_with_eos(doc["text"]), "<u4")
        for piece, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(0, end - 2048)
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = collect_rows(packed_pieces(spark, data_dir))
    assert list(pieces[0]) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert count_gapless_sequences(pieces, 2048) == bin_count_lower_bound(
        [piece["length"] for piece in pieces], 2048
    )


def test_sequences_contain_all_rows_including_duplicates_and_null_ids(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
        (2, None),
        *((n, generate_text(n, n)) for n in range(3, 12)),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        40,
    )
    actual = Counter()
    for sequence in assemble_sequences(pack_pieces(pieces_df, 40)).collect():
        ids_per_piece = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual.update(zip(sequence.doc_ids, map(tuple, ids_per_piece)))
    assert actual == Counter(
        (doc_id, tuple(encode_with_eos(text))) for doc_id, text in rows
    )


def test_sharding_adds_at_most_one_sequence_per_shard_with_skewed_ids(strained_spark):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    length = F.pmod(F.hash("id"), F.lit(60)) + 1
    pieces_df = strained_spark.range(3000).select(
        doc_id.alias("doc_id"), length.alias("length"), F.lit(7).alias("shard")
    )
    packed_rows = collect_rows(pack_pieces(pieces_df, capacity=100, shard_pieces=700))
    assert len(packed_rows) == 3000 and {piece["shard"] for piece in packed_rows} == {7}
    assert (
        count_gapless_sequences(packed_rows, 100)
        <= sum(piece["length"] for piece in packed_rows) / 100 + 5
    )


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(PySparkException, match="1 to 10 tokens"):
        pack_pieces(
            spark.createDataFrame([(1, 11)], "doc_id bigint, length bigint"),
            capacity=10,
        )
