"""Test near-duplicate groups against an all-pairs comparison, and verify the index's pigeonhole guarantee."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import near_dedup
from lotline.llm.corpus import read_documents
from lotline.llm.minhash import MultiIndex, compute_shingle_sets
from lotline.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from lotline.llm.queries import near_duplicate_groups
from lotline.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_corpus,
)


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(7, 6, 2, 4), MultiIndex(9, 3, 0, 1)]
)
def test_signatures_within_threshold_share_a_key_under_worst_case_mismatches(
    spark, index
):
    signatures = np.zeros((3, index.chunks, index.chunk_symbols), np.uint16)
    signatures[1:, :, : index.chunk_errors + 1] = 1
    signatures[1, 4, 0] = 0
    signatures = signatures.reshape(3, -1)
    signatures_df = spark.createDataFrame(
        enumerate(map(bytes, signatures)), "doc_id int, signature binary"
    )
    key_rows = index.keys(signatures_df).collect()
    base_keys, within_threshold_keys, beyond_threshold_keys = (
        {row.key for row in key_rows if row.doc_id == doc_id} for doc_id in range(3)
    )
    assert base_keys & within_threshold_keys and not base_keys & beyond_threshold_keys
    assert index.are_close(signatures[:1], signatures).tolist() == [[True, True, False]]


def test_signature_distances_are_binomial_and_false_negative_rate_is_low():
    index = MultiIndex()
    texts = [
        make_numbered_words(f"t{pair}w", start, start + 144)
        for pair in range(1500)
        for start in (0, 20)
    ]
    signatures = index.signatures(*compute_shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(index.length / 4, rel=0.02)
    assert distances.var() == pytest.approx(index.length * 3 / 16, rel=0.15)
    assert index.miss_chance(0.75) < 2e-4 and index.miss_chance(0.8) < 1e-6


def test_documents_sharing_only_a_passage_are_pruned_before_tiling(spark, monkeypatch):
    tiled_doc_ids = []
    original_make_tiles = near_dedup._open_bucket_tiles

    def make_tiles_spy(members, labels, tile_docs):
        tiled_doc_ids.extend(row.doc_id for row in labels.collect())
        return original_make_tiles(members, labels, tile_docs)

    monkeypatch.setattr(near_dedup, "_open_bucket_tiles", make_tiles_spy)
    texts = [
        f"{generate_text(0, 100)} {make_numbered_words(f'own{n}w', 0, 5 if n < 2 else 40)}"
        for n in range(200)
    ]
    assert (
        find_near_duplicates(documents(spark, list(enumerate(texts))))
        .where("NOT kept")
        .first()
        .doc_id
        == 1
    )
    assert sorted(tiled_doc_ids) == [0, 1]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS, sample_dir
    )


def test_handles_skewed_groups_chains_and_edge_cases_with_small_tiles(
    strained_spark, tmp_path
):
    rng = random.Random(0)
    original_words = generate_text(5, 150).split()
    variants = [
        [f"e{n}" if rng.random() < n % 10 / 250 else word for word in original_words]
        for n in range(120)
    ]
    texts = [
        *map(" ".join, variants),
        *(
            f"{generate_text(6, 80)} {generate_text(seed, 5 + seed % 40)}"
            for seed in range(100, 160)
        ),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 10)
        ),
        *(
            make_numbered_words("exactly", 0, 34),
            make_numbered_words("exactly", 0, 44),
            make_numbered_words("nearly", 0, 34),
            make_numbered_words("nearly", 0, 45),
        ),
        *[generate_text(7, 30)] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    groups_df = find_near_duplicates(
        read_documents(strained_spark, data_dir), NearDuplicateConfig(tile_docs=12)
    )
    assert_matches_corpus_sql(groups_df, NEAR_DUPLICATE_GROUPS, data_dir)


def test_exhaustive_index_has_no_false_negatives(spark):
    index = MultiIndex(chunks=1, chunk_symbols=1, chunk_errors=1)
    # This pair has a Jaccard similarity of exactly 0.75, but its default signatures happen to exceed the distance threshold.
    short_text = make_numbered_words("t10165w", 0, 34)
    long_text = make_numbered_words("t10165w", 0, 44)
    texts = [
        f"x {short_text}",
        f"{long_text} y",
        short_text,
        long_text,
        *EDGE_CASE_TEXTS,
        *(generate_text(3, size) for size in range(6, 40, 3)),
    ]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_shingles and 100 * len(left_shingles & right_shingles) >= 75 * len(
            left_shingles | right_shingles
        ):
            merged_roots = {roots[left_id], roots[right_id]}
            roots = [
                min(merged_roots) if root in merged_roots else root for root in roots
            ]
    groups_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), NearDuplicateConfig(index=index)
    )
    assert sorted(groups_df.collect()) == [
        (n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)
    ]
    assert roots[:4] == [0] * 4 and index.miss_chance(0) == 0


def test_drop_near_duplicates_preserves_schema_and_treats_same_id_as_one_document(
    spark,
):
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        1,
        3,
        4,
    ]
