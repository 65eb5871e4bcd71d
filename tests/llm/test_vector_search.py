"""Tests for top-k vector search, checked against brute-force scoring of all pairs."""

import numpy as np
import pytest

from lotline.llm.kd_tree import NO_ID, NO_SCORE, TopK, KdTree
from lotline.llm.queries import nearest_vectors
from lotline.llm.statements import NEAREST_VECTORS
from lotline.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import (
    SCHEMAS,
    assert_matches_corpus_sql,
    with_conflicting_columns,
)
from tests.support import measured


def brute_force_knn(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def search_one_tree(
    points: np.ndarray, num_queries: int, k: int
) -> tuple[list[tuple], int]:
    ids = np.arange(len(points))
    top_k = TopK(np.full((num_queries, k), NO_SCORE), np.full((num_queries, k), NO_ID))
    num_scored = KdTree.from_bytes(KdTree.build(points, ids, 8).to_bytes()).search(
        points[:num_queries], ids[:num_queries], top_k
    )
    indices = [(query_id, rank) for query_id in range(num_queries) for rank in range(k)]
    return [
        (query_id, rank + 1, top_k.ids[query_id, rank], top_k.scores[query_id, rank])
        for query_id, rank in indices
    ], num_scored


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        nearest_vectors(spark, sample_dir), NEAREST_VECTORS, sample_dir
    )


@pytest.mark.parametrize(
    ("width", "largest"), [(1, 2), (3, 2), (5, 300), (40, 30), (4, 2**29)]
)
def test_kd_tree_is_exact_with_ties_and_large_values(width, largest):
    points = np.random.default_rng(width).integers(-largest, largest + 1, (301, width))
    assert search_one_tree(points, 20, 4)[0] == brute_force_knn(
        dict(enumerate(points.tolist())), list(range(20)), 4
    )


def test_kd_tree_prunes_most_points_in_low_dimensions():
    directions = np.random.default_rng(0).normal(size=(5000, 3))
    points = np.floor(
        256 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    actual, num_scored = search_one_tree(points, 10, 5)
    assert actual == brute_force_knn(
        dict(enumerate(points.tolist())), list(range(10)), 5
    )
    assert num_scored < 0.1 * 10 * len(points)


def test_search_is_exact_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).integers(-3, 4, (600, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id bigint, vector array<int>"
    )
    result_df = top_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        5,
        shard_vectors=50,
        block_queries=8,
        leaf_size=4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, list(range(0, 600, 20)), 5
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.25, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            spark.createDataFrame(valid_rows + invalid_rows, SCHEMAS["embeddings"])
        )
    )
    result_df = top_inner_products(vectors_df, vectors_df.where("vec_id IN (0, 5)"), 5)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 128 * 256),
        (0, 2, 3, 128 * 64 - 256),
        (0, 3, 2, 0),
    ]


def test_large_vectors_are_searched_and_raise_only_when_result_overflows_int64(spark):
    embeddings = {
        0: [1.0, 0.0],
        1: [1e7, 0.0],
        2: [0.5, 2.0**100],
        3: [-(2.0**100), 0.0],
        4: [2.0**46, 1.0],
    }
    vectors_df = quantize(
        spark.createDataFrame(embeddings.items(), SCHEMAS["embeddings"])
    )
    quantized = {
        vec_id: [int(256 * x) for x in vector] for vec_id, vector in embeddings.items()
    }
    assert sorted(
        top_inner_products(vectors_df, vectors_df.where("vec_id = 0"), 3).collect()
    ) == brute_force_knn(quantized, [0], 3)
    for query_id, k in ((0, 4), (1, 1)):
        with pytest.raises(OverflowError, match=f"query {query_id}"):
            top_inner_products(vectors_df, vectors_df.where(f"vec_id = {query_id}"), k)


def test_additional_query_blocks_do_not_reshuffle_trees(spark):
    points = np.random.default_rng(2).integers(-99, 99, (4000, 64))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id bigint, vector array<int>"
    )
    shuffle_bytes = []
    for block_queries in (40, 12):
        with measured(spark) as metrics:
            top_inner_products(
                vectors_df,
                vectors_df.where("vec_id < 40"),
                1,
                block_queries=block_queries,
            )
        shuffle_bytes.append(metrics.bytes_shuffled)
    assert shuffle_bytes[1] < 1.02 * shuffle_bytes[0]
