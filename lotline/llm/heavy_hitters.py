"""Find heavy hitters, the keys that account for a large fraction of all rows, without shuffling the rows.

Uses the summaries of Misra and Gries, "Finding Repeated Elements" (1982), merged as in Agarwal et al.,
"Mergeable Summaries" (2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.session import materialize_as_table

DEFAULT_COUNTERS = 10_000
_VALUES_PER_MERGE = 100_000


def _merge(summary: pa.Table | None, values: list[pa.Array], counters: int) -> pa.Table:
    """Add ``values`` to the summary, then decrement all counts just enough to leave at most ``counters`` keys."""
    keys = pa.chunked_array(values)
    rows = pa.table({"key": keys, "count": np.ones(len(keys), np.int64)})
    rows = rows if summary is None else pa.concat_tables([summary, rows])
    merged = rows.group_by("key", use_threads=False).aggregate([("count", "sum")])
    counts = merged["count_sum"].to_numpy()
    if len(counts) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return pa.table({"key": merged["key"], "count": counts}).filter(counts > 0)


def misra_gries(
    arrays: Iterable[pa.Array], counters: int
) -> tuple[pa.Table | None, int]:
    """Return a summary of at most ``counters`` rows of ``key`` and ``count``, and the number ``n`` of values seen.

    Counts are never overestimated, and are underestimated by at most ``n / (counters + 1)``. A key missing from the
    summary has an estimated count of 0.
    """
    summary = None
    pending = []
    num_seen = 0
    num_merged = 0
    for array in arrays:
        pending.append(array)
        num_seen += len(array)
        if num_seen - num_merged >= _VALUES_PER_MERGE:
            summary = _merge(summary, pending, counters)
            pending = []
            num_merged = num_seen
    return (_merge(summary, pending, counters) if pending else summary), num_seen


def find_heavy_hitters(
    df: DataFrame, key: str, counters: int = DEFAULT_COUNTERS, **aggregates: Column
) -> DataFrame:
    """Return the repeated values of ``key`` that occur in more than ``1 / (counters + 1)`` of the rows.

    There are at most ``counters`` such values. Each task summarizes its partition, and the merged summary provides the
    candidates. A second pass verifies them and computes their exact ``group_size`` and ``aggregates``. Keys must not
    be null.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, num_seen = misra_gries((batch[0] for batch in batches), counters)
        if num_seen:
            yield from summary.to_batches()
            yield pa.record_batch([[None], [num_seen]], schema=summary.schema)

    schema = f"key {df.schema[key].dataType.simpleString()}, count bigint"
    merged = (
        df.select(key)
        .mapInArrow(summarize_partition, schema)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    # The null-key row holds the total row count, so it sorts first.
    top_counts = merged.orderBy(F.desc("count"), "key").limit(counters + 1).toArrow()
    row_count = max(top_counts["count"].to_pylist(), default=0)
    candidates = df.sparkSession.createDataFrame(top_counts, schema).select(
        F.col("key").alias(key)
    )
    groups = (
        df.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(
            F.count("*").alias("group_size"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )
    heavy_hitters = groups.where(
        F.col("group_size") > max(1, row_count // (counters + 1))
    )
    return materialize_as_table(heavy_hitters.repartition(1))


def with_group_totals(
    df: DataFrame, key: str, counters: int = DEFAULT_COUNTERS, **aggregates: Column
) -> DataFrame:
    """Add the per-key ``group_size`` and ``aggregates`` to each row.

    Rows with keys from ``find_heavy_hitters`` get them through a broadcast join. Only the remaining rows are shuffled,
    and none of their groups exceeds ``1 / (counters + 1)`` of the rows. ``df`` is scanned four times.
    """
    heavy_hitters = F.broadcast(find_heavy_hitters(df, key, counters, **aggregates))
    window = Window.partitionBy(key)
    window_columns = {
        name: agg.over(window)
        for name, agg in {"group_size": F.count("*"), **aggregates}.items()
    }
    return (
        df.join(heavy_hitters, key, "left_anti")
        .withColumns(window_columns)
        .unionByName(df.join(heavy_hitters, key))
    )
