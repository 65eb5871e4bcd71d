"""Near-duplicate detection by a multi-index Hamming join of MinHash signatures, verified on full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket the representatives by their ``MultiIndex`` keys. Every pair within the distance threshold shares a bucket.
3. Prune documents with too many unique shingles to match any other. This empties hot buckets caused by boilerplate.
4. Compare each remaining document with its anchor, the most common minimum id among its buckets. This resolves large
   near-duplicate clusters and closes every bucket whose members are then all linked. Steps 3 and 4 take linear time.
5. In the buckets still open, compare the signatures of unlinked members, then verify the candidates on their shingle
   sets. Both run in tiles of bounded size, and each tile returns a spanning forest instead of all matching pairs.
6. Compute the connected components of the resulting edges.

Bucket sizes are not capped, and candidate pairs are never materialized as rows. Only a large group of texts just
below the similarity threshold takes time quadratic in its size, and that work is spread evenly over tiles.

A null text, or one with no words, has an empty shingle set and matches nothing. Texts are never truncated. Rows that
share an id count as one document, with one of their shingle sets chosen deterministically. Rows with a null id are
skipped. An empty input gives an empty result, and other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)
from lotline.llm.heavy_hitters import with_group_totals
from lotline.llm.joins import join_on_doc_id
from lotline.llm.minhash import MultiIndex, compute_shingle_sets
from lotline.llm.texts import map_text, select_id_and_text, struct_array
from lotline.operators.graphs import connected_components
from lotline.operators.skew import HotKeys, join_large, join_lookup, join_salted
from lotline.session import materialize_as_table

# When sizing a tile of shingle sets, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 500
_BLOCK_CANDIDATES_SCHEMA = "block bigint, other bigint, ids array<bigint>"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The default ``index`` misses one in ten thousand pairs at exactly 75 percent, and almost none above that; see
    ``MultiIndex.miss_chance``. ``tile_docs`` limits how much a task compares at once and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    index: MultiIndex = MultiIndex()
    tile_docs: int = 1_000

    def is_met(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Sizes may be scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def _minhash_sketch(config: NearDuplicateConfig, with_shingles: bool = False) -> Column:
    """Return a struct column of each text's ``digest``, ``n_shingles``, ``signature`` and, optionally, ``shingles``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
        signatures = config.index.signatures(shingles, offsets)
        return struct_array(
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            n_shingles=np.diff(offsets),
            signature=to_binary_array(
                signatures.ravel(), np.arange(len(offsets)) * config.index.length
            ),
            **(
                {"shingles": to_list_array(shingles.view(np.int64), offsets)}
                if with_shingles
                else {}
            ),
        )

    fields = (
        "digest binary, n_shingles bigint, signature binary"
        + ", shingles array<bigint>" * with_shingles
    )
    return map_text(compute_sketches, fields).alias("sketch")


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_binary(batch["signature"], np.uint16)[0].reshape(len(batch), -1)


def _find_bucket_members(representatives: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``head`` (the bucket's minimum id) for buckets with more than one document."""
    members = with_group_totals(
        index.keys(representatives), "key", head=F.min("doc_id")
    )
    return materialize_as_table(
        members.where(F.col("group_size") > 1).drop("group_size")
    )


def _build_anchored_shingle_sets(
    docs: DataFrame, members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the ``anchor`` and shingle set of each document that shares a bucket. Other texts are not re-shingled."""
    anchors = materialize_as_table(
        members.groupBy("doc_id").agg(
            F.mode("head", deterministic=True).alias("anchor")
        )
    )
    sketches = join_on_doc_id(docs, anchors, "inner").select(
        "doc_id", "anchor", _minhash_sketch(config, with_shingles=True)
    )
    deduplicated = sketches.groupBy("doc_id", "anchor").agg(
        F.min_by("sketch", "sketch.digest").alias("sketch")
    )
    return materialize_as_table(
        deduplicated.select("doc_id", "anchor", "sketch.*").drop("digest")
    )


def _prune_unmatchable_docs(
    shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Drop documents with too many unique shingles to meet the similarity threshold with any other document."""
    doc_columns = ("doc_id", "n_shingles")
    by_shingle = shingle_sets.select(
        *doc_columns, F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in doc_columns),
    )
    unique_counts = (
        doc_frequencies.where(F.col("holders") == 1).groupBy(*doc_columns).count()
    )
    max_overlap = F.col("n_shingles") - F.col("count")
    unmatchable_ids = materialize_as_table(
        unique_counts.where(
            ~config.is_met(max_overlap, F.col("n_shingles"), max_overlap)
        ).select("doc_id")
    )
    return join_on_doc_id(shingle_sets, unmatchable_ids, "left_anti")


def _compare_with_anchors(
    shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign each document a ``label`` (its anchor if the two match, otherwise its own id) and a ``block``.

    A block is a bounded-size subset of the documents with the same anchor, which are likely to be compared with each
    other.
    """
    weight = F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    block_counts = shingle_sets.groupBy(F.col("anchor").alias("doc_id")).agg(
        F.ceil(weight / config.tile_docs).alias("blocks")
    )
    anchors = join_on_doc_id(
        shingle_sets.select("doc_id", "shingles"), block_counts, "inner"
    ).toDF("anchor", "theirs", "blocks")
    hot_keys = HotKeys.find(shingle_sets, ["anchor"], row_cost=20)
    paired = join_salted(
        _prune_unmatchable_docs(shingle_sets, config),
        anchors,
        hot_keys,
        F.col("doc_id"),
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    label = F.when(
        config.is_met(intersection_size, F.col("n_shingles"), F.size("theirs")),
        F.col("anchor"),
    )
    block = F.xxhash64("anchor", F.pmod(F.hash("doc_id"), "blocks")).alias("block")
    return materialize_as_table(
        paired.select(
            "doc_id", F.coalesce(label, "doc_id").alias("label"), block, "signature"
        )
    )


def _assign_tiles(df: DataFrame, own: str, other: str, *keys: str) -> DataFrame:
    """Add a ``tile`` id for each row's unordered (``own``, ``other``) pair, and flag it ``left``, ``right`` or both."""
    tile = F.xxhash64(*keys, F.least(own, other), F.greatest(own, other))
    return df.withColumns(
        {
            "tile": tile,
            "left": F.col(own) <= F.col(other),
            "right": F.col(own) >= F.col(other),
        }
    )


def _map_tiles(
    df: DataFrame, tile_fn: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``tile_fn`` to each tile, with its rows sorted by ``block``, and return the rows it yields."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = find_run_offsets(tiles["tile"].to_numpy())
        if results := [
            row for start, end in pairwise(offsets) for row in tile_fn(tiles[start:end])
        ]:
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = find_run_offsets(batch["tile"].to_numpy())[-2]
            yield from process_tiles(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        for batch in pending:
            yield from process_tiles(batch)

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "block")
        .mapInArrow(process_partition, schema)
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, index: MultiIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices, and a mask of the pairs with close signatures and different labels."""
    signatures = _signature_matrix(tile)
    labels = tile["label"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    return (
        left,
        right,
        index.are_close(signatures[left], signatures[right])
        & (labels[left, None] != labels[right]),
    )


def _open_bucket_tiles(
    members: DataFrame, labels: DataFrame, tile_docs: int
) -> DataFrame:
    """Build tiles that cover every pair of bucket members, except pairs where both have its most common label.

    Members with other labels are hashed across the bucket's first slices. Members with the most common label are
    hashed across the last of those slices and any that follow.
    """
    labelled = materialize_as_table(
        join_on_doc_id(members.drop("head"), labels.select("doc_id", "label"), "inner")
    )
    bucket_size = F.sum("count")
    common_count = F.max("count")
    buckets = labelled.groupBy("key", "label").count().groupBy("key")
    buckets = buckets.agg(
        F.max_by("label", F.struct("count", "label")).alias("common"),
        F.ceil((bucket_size - common_count) / tile_docs).alias("rare_slices"),
        F.ceil(common_count / tile_docs).alias("common_slices"),
    )
    open_members = join_lookup(
        labelled, buckets.where(F.col("rare_slices") > 0), ["key"]
    )
    is_common = F.col("label") == F.col("common")
    last_rare_slice = F.col("rare_slices") - 1
    salt = F.hash("doc_id", "key")
    own_slice = F.when(
        is_common, last_rare_slice + F.pmod(salt, "common_slices")
    ).otherwise(F.pmod(salt, "rare_slices"))
    last_slice = F.when(is_common, last_rare_slice).otherwise(
        last_rare_slice + F.col("common_slices") - 1
    )
    with_signatures = join_large(
        open_members, labels.drop("label"), ["doc_id"]
    ).withColumn("slice", own_slice)
    tiles = _assign_tiles(
        with_signatures.withColumn(
            "other", F.explode(F.sequence(F.lit(0), last_slice))
        ),
        "slice",
        "other",
        "key",
    )
    return tiles.select("tile", "left", "right", *labels.columns)


def _find_block_candidates(tile: pa.RecordBatch, index: MultiIndex) -> Iterator[tuple]:
    """Yield (block, other, ids) for the documents in a block that have a candidate match in the same or another block."""
    left, right, candidates = _find_candidate_pairs(tile, index)
    if candidates.any():
        ids = tile["doc_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        directions = [(left, right, candidates), (right, left, candidates.T)]
        for source_rows, target_rows, matrix in (
            directions[:1] if np.array_equal(left, right) else directions
        ):
            source_offsets = find_run_offsets(blocks[source_rows])
            target_starts = find_run_offsets(blocks[target_rows])[:-1]
            has_candidate = np.logical_or.reduceat(matrix, target_starts, axis=1)
            for row, column in np.argwhere(
                np.logical_or.reduceat(has_candidate, source_offsets[:-1])
            ):
                members = slice(source_offsets[row], source_offsets[row + 1])
                yield blocks[source_rows[source_offsets[row]]], blocks[
                    target_rows[target_starts[column]]
                ], ids[source_rows[members][has_candidate[members, column]]]


def _verify_candidate_pairs(
    tile: pa.RecordBatch, config: NearDuplicateConfig
) -> Iterator[tuple]:
    """Yield the edges of a spanning forest over the tile's matching labels. Already connected pairs are skipped."""
    left, right, candidates = _find_candidate_pairs(tile, config.index)
    if np.array_equal(left, right):
        candidates = np.triu(candidates)
    codes = tile["shingles"].flatten().dictionary_encode().indices.to_numpy()
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    last_seen_row = np.full(len(codes), -1, np.int32)
    labels = tile["label"].to_numpy()
    components = labels.copy()
    for row, is_candidate in zip(left, candidates):
        other_rows = right[is_candidate & (components[right] != components[row])]
        if len(other_rows):
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[other_rows], sizes[other_rows])]
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
            )
            linked = components[
                np.append(
                    row,
                    other_rows[
                        config.is_met(intersection_sizes, sizes[row], sizes[other_rows])
                    ],
                )
            ]
            components[np.isin(components, linked)] = linked.min()
    yield from set(
        zip(
            labels[labels != components].tolist(),
            components[labels != components].tolist(),
        )
    )


def _build_similarity_edges(
    docs: DataFrame, representatives: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    members = _find_bucket_members(representatives, config.index)
    shingle_sets = _build_anchored_shingle_sets(docs, members, config)
    labels = _compare_with_anchors(shingle_sets, config)

    tiles = _open_bucket_tiles(members, labels, config.tile_docs)
    block_pairs = _map_tiles(
        tiles,
        lambda tile: _find_block_candidates(tile, config.index),
        _BLOCK_CANDIDATES_SCHEMA,
    ).groupBy("block", "other")
    candidates = block_pairs.agg(
        F.explode(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("doc_id")
    )
    candidates = candidates.groupBy("doc_id").agg(
        F.collect_list("other").alias("others")
    )
    candidate_sets = join_large(
        join_large(candidates, labels, ["doc_id"]),
        shingle_sets.select("doc_id", "shingles"),
        ["doc_id"],
    )
    tiles = _assign_tiles(
        candidate_sets.withColumn("other", F.explode("others")).drop("others"),
        "block",
        "other",
    )
    verified_edges = _map_tiles(
        tiles,
        lambda tile: _verify_candidate_pairs(tile, config),
        "node bigint, other bigint",
    )
    return verified_edges.union(labels.select("doc_id", "label"))


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per document."""
    docs = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    sketches = (
        docs.select("doc_id", _minhash_sketch(config))
        .groupBy("doc_id")
        .agg(F.min("sketch").alias("sketch"))
    )
    sketches = materialize_as_table(sketches.select("doc_id", "sketch.*"))
    identical_sets = sketches.where(F.col("n_shingles") > 0).groupBy(
        "digest", "signature"
    )
    representatives = materialize_as_table(
        identical_sets.agg(F.min("doc_id").alias("doc_id"))
    )

    roots = connected_components(
        _build_similarity_edges(docs, representatives, config)
    ).withColumnRenamed("node", "doc_id")
    with_roots = join_large(representatives, roots, ["doc_id"], "left")
    components = with_roots.select("digest", F.coalesce("root", "doc_id").alias("root"))
    component_id = F.coalesce("root", "doc_id")
    return join_lookup(
        sketches.drop("signature"), components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate group, plus rows with a null id, with all columns."""
    duplicate_ids = materialize_as_table(
        find_near_duplicates(docs, config).where(~F.col("kept")).select("doc_id")
    )
    return join_on_doc_id(docs, duplicate_ids, "left_anti")
