"""Detect placeholder and mistyped prices, and compute averages that exclude them."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import safe_divide
from lotline.market.prices import PEER_GROUP_KEYS, with_peer_median
from lotline.operators.sightings import latest_cards
from lotline.operators.skew import HotKeys
from lotline.session import materialize, materialize_as_table

MIN_PEERS = 5
OUTLIER_FACTOR = 5

CLIP_DEVIATIONS = 3
# Prevents floating-point error from dropping an amount that is exactly on the clipping bound.
CLIP_TOLERANCE = 1e-9


def price_outliers(cards: DataFrame) -> DataFrame:
    """Return listings priced above five times, or below a fifth of, the median for their city and property type."""
    amount = F.col("amount")
    median = F.col("peer_median")
    side = F.when(amount > OUTLIER_FACTOR * median, "high").when(
        OUTLIER_FACTOR * amount < median, "low"
    )
    return (
        with_peer_median(latest_cards(cards, *PEER_GROUP_KEYS, "amount").dropna())
        .where((F.col("peers") >= MIN_PEERS) & side.isNotNull())
        .select(
            "listing_id",
            *PEER_GROUP_KEYS,
            "amount",
            "peers",
            median.cast("double"),
            side.alias("side"),
        )
    )


def clipped_city_average(cards: DataFrame) -> DataFrame:
    """Compute each city's mean amount after iterative 3-sigma clipping on a log scale.

    A city's retained amounts always form an interval, so each iteration materializes only one row per city
    and rereads a fixed table of distinct amounts. Cities that have converged are excluded from later iterations.
    """
    listings = latest_cards(cards, "city", "amount").dropna().where(F.col("amount") > 0)
    amount_counts = materialize(
        listings.groupBy("city", "amount").agg(F.count("*").alias("copies"))
    )
    hot_cities = HotKeys.find(amount_counts, ["city"])
    pending = amount_counts.groupBy("city").agg(
        F.sum("copies").alias("listings"),
        F.log(F.max_by("amount", F.struct("copies", "amount"))).alias("origin"),
        F.lit(float("-inf")).alias("low"),
        F.lit(float("inf")).alias("high"),
    )
    results = []
    for iteration in count():
        city_stats = materialize_as_table(
            _clip_once(hot_cities.join(amount_counts, pending))
        )
        converged = city_stats.where("is_settled").withColumn(
            "rounds", F.lit(iteration)
        )
        results.append(
            converged.select("city", "listings", "kept", "rounds", "average_price")
        )
        pending = city_stats.where(~F.col("is_settled"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, results)


def _clip_once(amount_counts: DataFrame) -> DataFrame:
    """Aggregate each city's amounts between ``low`` and ``high``, and tighten those bounds.

    Log amounts are centered on ``origin``, the log of the most frequent amount, to keep the variance
    numerically stable when nearly all amounts are equal.
    """
    offset = F.log("amount") - F.col("origin")
    weight = F.col("copies")
    mean = F.sum(offset * weight) / F.sum(weight)
    variance = F.greatest(
        F.sum(offset**2 * weight) / F.sum(weight) - mean**2, F.lit(0.0)
    )
    max_deviation = CLIP_DEVIATIONS * F.sqrt(variance) + CLIP_TOLERANCE
    return (
        amount_counts.where(offset.between(F.col("low"), F.col("high")))
        .groupBy("city", "listings", "origin")
        .agg(
            F.sum(weight).alias("kept"),
            safe_divide(F.sum(F.col("amount") * weight), F.sum(weight)).alias(
                "average_price"
            ),
            F.greatest(F.max("low"), mean - max_deviation).alias("low"),
            F.least(F.min("high"), mean + max_deviation).alias("high"),
            (
                (F.min(offset) >= mean - max_deviation)
                & (F.max(offset) <= mean + max_deviation)
            ).alias("is_settled"),
        )
    )
