"""Compute exact quantiles of asking prices without collecting all of a group's amounts in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.ordering import OrderedGroups, total, sum_preceding
from lotline.session import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the row count (``listings``) and the named quantiles of ``amount`` per key, as exact decimals.

    Each quantile is linearly interpolated at the 0-based rank ``probability * (listings - 1)``.
    Equal amounts are pre-aggregated before any shuffle, which leaves few rows because prices often repeat.
    """
    counts_df = materialize(
        df.groupBy(*keys, "amount").agg(F.count("*").alias("copies"))
    )
    ranked_groups = OrderedGroups.of(counts_df, keys, ["amount"]).with_running(
        first_rank=sum_preceding(F.col("copies")), listings=total(F.col("copies"))
    )
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked_groups.rows().groupBy(*keys, "listings").agg(*quantiles)


def _quantile(probability: float) -> Column:
    rank = F.lit(Decimal(str(probability))) * (F.col("listings") - 1)
    lower, upper = (
        F.max(F.when(F.col("first_rank") <= integer_rank, F.col("amount")))
        for integer_rank in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * (rank % 1)
