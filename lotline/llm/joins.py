"""Joins that avoid shuffling text and other wide columns where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table of this many ids takes about 40 MB.
MAX_BROADCAST_IDS = 1_000_000


def join_on_doc_id(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join ``wide_df`` on ``doc_id`` to ``lookup_df``, a narrow table with a few numeric columns per document.

    ``lookup_df`` is counted eagerly. If it has at most ``max_broadcast_ids`` rows, it is broadcast to avoid shuffling
    ``wide_df``; otherwise both are shuffled for a sort-merge join. The columns of ``wide_df`` keep their order and types.
    """
    lookup_df = lookup_df.hint(
        "broadcast" if lookup_df.count() <= max_broadcast_ids else "merge"
    )
    joined = wide_df.alias("rows").join(
        lookup_df.alias("ids"), F.col("rows.doc_id") == F.col("ids.doc_id"), how
    )
    return joined.drop(F.col("ids.doc_id"))
