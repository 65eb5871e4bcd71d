"""Best-fit packing of documents into training sequences, based on Ding et al., "Fewer Truncations Improve Language
Modeling" (2024): only documents longer than a sequence are split, and the resulting pieces are bin-packed.

Null or empty text produces only the end token. Text is never truncated. Every row is packed, including duplicates
and rows with a null id. Empty input produces no pieces, and extra document columns are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import to_binary_array, sizes_to_offsets, offsets_to_row_indices
from lotline.llm.bin_completion import best_fit_decreasing, branch_and_bound
from lotline.llm.byte_bpe import BroadcastTokenizer
from lotline.llm.texts import select_id_and_text, split_batches
from lotline.operators.skew import HotKeys, join_large
from lotline.session import materialize_as_table

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 30_000
STEPS_PER_PIECE = 20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "piece_key bigint, sequence_id bigint, offset bigint"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it so every piece after the first fills a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and the token
    ``ids`` as little-endian uint32 values.
    """
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_path)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids = [
                np.append(tokenizer.encode(text), eos_token_id)
                for text in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(row) for row in token_ids])
            piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
            doc_index = offsets_to_row_indices(piece_offsets)
            piece_index = np.arange(piece_offsets[-1])
            end = (
                token_counts[doc_index]
                - (piece_offsets[doc_index + 1] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": (piece_index - piece_offsets[doc_index]).astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        np.concatenate(token_ids).astype("<u4"),
                        sizes_to_offsets(end - start),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(split_documents, _PIECES_SCHEMA)


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack the pieces of one shard. Each sequence's id is the key of its first piece."""
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece_key", "ascending")]
    )
    bins = branch_and_bound(
        best_fit_decreasing(shard["length"].to_pylist(), capacity),
        capacity,
        steps_per_piece * len(shard),
    )
    lengths = np.concatenate(bins)
    bin_offsets = sizes_to_offsets([len(items) for items in bins])
    keys = np.empty(len(shard), np.int64)
    keys[np.argsort(-lengths, kind="stable")] = shard["piece_key"].to_numpy()
    bin_starts = bin_offsets[offsets_to_row_indices(bin_offsets)]
    token_offsets = sizes_to_offsets(lengths)
    return pa.table(
        {
            "piece_key": keys,
            "sequence_id": keys[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
        }
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Hash-partition pieces by ``doc_id`` for deterministic packing. Hot keys use ``piece_key`` to avoid skew."""
    count = pieces.count()
    regular_df, hot_df = HotKeys.find(pieces, ["doc_id"], count).split(pieces)

    def shard_by(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count // shard_pieces + 1))

    sharded_df = regular_df.withColumn("shard", shard_by("doc_id"))
    return (
        sharded_df
        if hot_df is None
        else sharded_df.unionByName(hot_df.withColumn("shard", shard_by("piece_key")))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``length`` and any other columns) a ``sequence_id`` and an ``offset`` within it.

    A full-length piece forms its own sequence. For the rest, only keys and lengths are hash-partitioned into shards of
    about ``shard_pieces`` pieces. Shards have the same length distribution, so sharding costs about one extra sequence
    per shard. Each shard is packed by bin completion. If the ``steps_per_piece`` budget runs out before optimality is
    proven, the best packing so far is used; it places every piece and is at least as good as best-fit decreasing.
    """
    length_error = F.raise_error(F.lit(f"A piece must hold 1 to {capacity} tokens."))
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    ).otherwise(length_error)
    key = F.monotonically_increasing_id().alias("piece_key")
    keyed_df = materialize_as_table(
        pieces.select(key, "doc_id", length.alias("length"), F.struct("*").alias("row"))
    )
    full_df = keyed_df.where(F.col("length") == capacity)
    short_df = keyed_df.where(F.col("length") < capacity)

    shards = _assign_shards(short_df.drop("row"), shard_pieces).groupBy("shard")
    placements_df = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, steps_per_piece), _PLACEMENTS_SCHEMA
    )
    singletons_df = full_df.withColumns(
        {"sequence_id": F.col("piece_key"), "offset": F.lit(0).cast("bigint")}
    )
    packed_df = join_large(short_df, placements_df, ["piece_key"]).unionByName(
        singletons_df
    )
    input_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return packed_df.select(*input_columns, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            token_ids,
        )
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )
