"""Exact top-k inner product search using one KD-tree per shard of vectors.

The trees are materialized once and never reshuffled. Queries are broadcast in size-limited blocks, and shards are
searched in rounds, with the total searched growing 8x per round. Each query's current k-th score is the threshold for
the next round: bounding boxes that cannot beat it are pruned, and only points that beat it are returned.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.kd_tree import NO_ID, NO_SCORE, TOO_HIGH, TOO_LOW, TopK, KdTree
from lotline.operators.skew import top_n_per_key
from lotline.session import materialize_as_table

SHARD_VECTORS = 16_384
# Per-block limits on the number of queries and the total number of vector components (32 MB).
BLOCK_QUERIES = 65_536
BLOCK_COMPONENTS = 1 << 22
LEAF_SIZE = 64

# Number of queries batched into a single tree traversal.
_FRONTIER_QUERIES = 2_048
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Values are stored as doubles to avoid integer overflow. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vector = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2**53, F.floor(x).cast("double")).otherwise(x),
    )
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _iter_query_blocks(
    queries: DataFrame, query_count: int, max_size: int
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``max_size`` queries, each sorted by id. Block sizes are checked before collecting."""
    block_count, largest_size = 1, query_count
    while largest_size > max_size:
        block_count = -(-block_count * largest_size * 9 // (max_size * 8))
        sizes = queries.groupBy(
            F.pmod(F.xxhash64("vec_id"), F.lit(block_count))
        ).count()
        largest_size = sizes.agg(F.max("count")).first()[0]
    for block_id in range(block_count):
        yield queries.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(block_count)) == block_id
        ).toArrow().sort_by("vec_id")


def _search_trees(trees: DataFrame, query_block: Broadcast, k: int) -> DataFrame:
    """Search each tree within its partition for points that beat each query's current k-th result."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in (
            KdTree.from_bytes(serialized.as_py())
            for batch in batches
            for serialized in batch["tree"]
        ):
            for start in range(0, len(query_block.value[0]), _FRONTIER_QUERIES):
                ids, vectors, *kth = (
                    column[start : start + _FRONTIER_QUERIES]
                    for column in query_block.value
                )
                top_k = TopK(*(np.repeat(column, k, axis=1) for column in kth))
                tree.search(vectors, ids, top_k)
                hits = np.nonzero(
                    TopK(*kth).beaten_by(np.arange(len(ids)), top_k.scores, top_k.ids)
                )
                yield pa.record_batch(
                    [ids[hits[0]], top_k.ids[hits], top_k.scores[hits]], column_names
                )

    column_names = ["query_id", "vec_id", "score"]
    return trees.select("tree").mapInArrow(
        search_partition, ", ".join(f"{name} bigint" for name in column_names)
    )


def _search_block(
    trees: DataFrame, shard_count: int, queries: pa.Table, dim: int, k: int
) -> DataFrame:
    """Return the top-k results for one block of queries."""
    spark = trees.sparkSession
    ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries["vector"], dim)
    kth_scores = np.full((len(ids), 1), NO_SCORE)
    kth_ids = np.full((len(ids), 1), NO_ID)
    top_k = spark.createDataFrame([], _RESULT_SCHEMA).limit(0)
    shard_range = range(1)
    while shard_range:
        kth = top_k.where(F.col("rank") == k).toArrow()
        rows = np.searchsorted(ids, kth["query_id"].to_numpy())
        kth_scores[rows, 0], kth_ids[rows, 0] = (
            kth["score"].to_numpy(),
            kth["vec_id"].to_numpy(),
        )
        query_block = spark.sparkContext.broadcast((ids, vectors, kth_scores, kth_ids))
        candidates = _search_trees(
            trees.where(F.col("shard").between(shard_range[0], shard_range[-1])),
            query_block,
            k,
        )
        ranked = top_n_per_key(
            candidates.unionByName(top_k.drop("rank")),
            ["query_id"],
            [F.desc("score"), "vec_id"],
            k,
        )
        top_k = materialize_as_table(
            ranked.withColumnRenamed("position", "rank").select(top_k.columns)
        )
        query_block.destroy()
        shard_range = range(shard_range.stop, min(8 * shard_range.stop, shard_count))
    for row in top_k.where(F.col("score").isin(TOO_LOW, TOO_HIGH)).take(1):
        raise OverflowError(
            f"The score of query {row.query_id} with vector {row.vec_id} does not fit 64 bits."
        )
    return top_k


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``; if either is empty, so is the result. A query never matches its own id,
    ties are broken by the smaller id, and all candidates are returned if there are fewer than ``k``. Short vectors are
    zero-padded. Duplicate rows are removed, and queries sharing an id use the greatest vector. Raises ``OverflowError``
    if a score in the result does not fit in 64 bits. Shard, block and leaf sizes do not affect the result.
    """
    vectors = materialize_as_table(vectors.select("vec_id", "vector").distinct())
    queries = materialize_as_table(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    ]
    (vector_count, _), (query_count, _) = shapes
    if not vector_count or not query_count:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
    dim = max(max_dim or 1 for _, max_dim in shapes)
    shard_count = -(-vector_count // shard_vectors)

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            _to_matrix(shard["vector"], dim), shard["vec_id"].to_numpy(), leaf_size
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    shards = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shard_count))
    ).groupBy("shard")
    trees = materialize_as_table(
        shards.applyInArrow(build_tree, "shard bigint, tree binary")
    )
    blocks = _iter_query_blocks(
        queries, query_count, max(1, min(block_queries, BLOCK_COMPONENTS // dim))
    )
    return reduce(
        DataFrame.union,
        (_search_block(trees, shard_count, block, dim, k) for block in blocks if block),
    )
