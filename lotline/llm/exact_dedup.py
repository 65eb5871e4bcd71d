"""Exact deduplication with separate handling of heavy hitters to avoid skew.

Texts are duplicates if they are identical after ASCII lowercasing, and are compared by SHA-256 digest. A boilerplate
page can have billions of copies, so heavy-hitter digests are found first and broadcast with the verified id to keep.
Their duplicates are then resolved map-side, and only the remaining digests are shuffled.

A null text is treated as empty. Each duplicate group keeps its largest ``doc_id``, with null ids ranked lowest. Texts
are hashed in full regardless of length, and empty input gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.heavy_hitters import (
    DEFAULT_COUNTERS,
    find_heavy_hitters,
    with_group_totals,
)
from lotline.llm.texts import map_text
from lotline.operators.skew import build_bloom_filter, top_n_per_key
from lotline.session import materialize_as_table


def _hash_texts(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    return pa.array([sha256(text).digest() for text in lowercased], pa.binary())


def _digest_column() -> Column:
    return map_text(_hash_texts, "binary").alias("digest")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize_as_table(
        docs.select(F.col("doc_id").cast("bigint"), _digest_column())
    )


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    No text is shuffled. Identical rows each count towards ``group_size`` and get the same result. Other columns are
    ignored. ``counters`` limits the size of the Misra-Gries summaries and the broadcast, and never affects the result.
    """
    groups = with_group_totals(
        _materialize_digests(docs), "digest", counters, keep_id=F.max("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _find_duplicate_ids(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each row with a non-unique digest, without shuffling the ``heavy_hitters`` rows."""
    tail = digests.join(heavy_hitters, "digest", "left_anti").withColumn(
        "n", F.count("*").over(Window.partitionBy("digest"))
    )
    return (
        tail.where("n > 1")
        .select("doc_id")
        .union(digests.join(heavy_hitters, "digest", "left_semi").select("doc_id"))
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return exactly one unmodified row of ``docs`` per distinct text, preserving all columns regardless of name.

    If duplicates also share a ``doc_id``, the row with the smallest hash over all columns is kept.

    A Bloom filter is built from the ids that have duplicates. Rows that it rules out are neither rehashed nor
    shuffled. Its size is capped, so beyond a few million duplicates false positives increase, but the result is
    unaffected.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = F.broadcast(
        find_heavy_hitters(digests, "digest", counters, keep_id=F.max("doc_id"))
    )
    maybe_duplicate = build_bloom_filter(_find_duplicate_ids(digests, heavy_hitters))
    rows = (
        docs.where(maybe_duplicate)
        .select(F.struct("*").alias("row"), _digest_column())
        .join(heavy_hitters, "digest", "left")
    )
    candidates = rows.where(
        F.col("group_size").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    )
    order = [F.desc_nulls_last("row.doc_id"), F.xxhash64(F.col("row").cast("string"))]
    deduplicated = top_n_per_key(
        candidates.select("digest", "row"), ["digest"], order, 1
    ).select("row.*")
    return docs.where(~maybe_duplicate).union(deduplicated)
