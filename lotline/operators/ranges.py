"""ID range filters for predicate pushdown. Parquet checks them against min/max statistics to skip files and pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64

# IDs are aggregated into about this many equal-width buckets at most, which bounds the rows collected to the driver.
_HISTOGRAM_BUCKETS = 16_384


def parse_ranges(text: str) -> list[tuple[int, int]]:
    """Parse a string such as ``7,20-29`` into inclusive ``(start, end)`` ID ranges."""
    matches = [
        re.fullmatch(r"\s*(-?\d+)(?:-(-?\d+))?\s*", part) for part in text.split(",")
    ]
    if not all(matches):
        raise ValueError(f"Ids are given as in 7,20-29, not as {text!r}.")
    return [(int(match[1]), int(match[2] or match[1])) for match in matches]


def in_ranges(column: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether ``column`` falls within any of the inclusive ``ranges``."""
    if len(ranges) < 2:
        return F.col(column).between(*ranges[0]) if ranges else F.lit(False)
    return in_ranges(column, ranges[: len(ranges) // 2]) | in_ranges(
        column, ranges[len(ranges) // 2 :]
    )


def build_range_filter(
    ids_df: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate that matches every value of an integer ``column`` in ``ids_df`` and excludes the widest gaps."""
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(
        F.col(column).cast("bigint"),
        ((max_id - min_id) // _HISTOGRAM_BUCKETS).bit_length(),
    )
    _, bucket_mins, bucket_maxes = zip(
        *sorted(
            ids_df.dropna(subset=column)
            .groupBy(bucket)
            .agg(F.min(column), F.max(column))
            .collect()
        )
    )
    gaps = sorted(
        (bucket_maxes[index - 1] - bucket_mins[index], index)
        for index in range(1, len(bucket_mins))
    )
    split_indices = sorted(
        index for negated_gap, index in gaps[: max_ranges - 1] if negated_gap < -1
    )
    return in_ranges(
        column,
        [
            (bucket_mins[start], bucket_maxes[end - 1])
            for start, end in pairwise([0, *split_indices, len(bucket_mins)])
        ],
    )
