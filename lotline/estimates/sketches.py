"""Single-pass distinct counts, percentiles and frequent items using Spark's built-in sketches.

Each task emits one sketch per group. A million tasks would overwhelm a single reducer, so large groups
use two-stage aggregation: sketches are merged within buckets of partitions, then across buckets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.prices import AMOUNT_TYPE
from lotline.operators.sightings import complete_cards, sightings
from lotline.operators.skew import join_small_lookup

MERGE_BUCKETS = 512

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
WINDOW_DAYS = 28

PERCENTILES = (5, 25, 50, 75, 95)
# A KLL sketch of this size has a rank error below 0.4% at 99% confidence.
QUANTILE_SKETCH_SIZE = 800
CENT = Decimal("0.01")

# Locations in at least 0.5% of rows must be reported and those under 0.4% must not, so the threshold is
# the midpoint. Tracking this many items keeps the count error below 0.03% of the total row count.
FREQUENT_MIN_SUPPORT = 0.0045
FREQUENT_MAX_ITEMS_TRACKED = 10_000


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. Self-union the sketch first, as unmerged estimates depend on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_city_listings(cards: DataFrame) -> DataFrame:
    """Return the exact card count and approximate distinct listing and firm counts per city."""
    return (
        sightings(cards, "city", "firm")
        .dropna(subset="city")
        .groupBy("city", _merge_bucket())
        .agg(
            F.count("*").alias("cards"),
            _hll_sketch("listing_id").alias("listings"),
            _hll_sketch("firm").alias("firms"),
        )
        .groupBy("city")
        .agg(
            F.sum("cards").alias("cards"),
            _estimate_distinct_count(F.hll_union_agg("listings")).alias("listings"),
            _estimate_distinct_count(F.hll_union_agg("firms")).alias("firms"),
        )
    )


def build_daily_listing_sketches(cards: DataFrame, areas: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of listing IDs per region and day."""
    sightings_with_region = join_small_lookup(
        sightings(cards, "city", "capture_date"), areas, ["city"]
    )
    return sightings_with_region.groupBy("region", "capture_date").agg(
        _hll_sketch("listing_id").alias("sketch")
    )


def estimate_rolling_listings(
    daily_sketches: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct listings per region over a trailing window of ``days`` days, using only daily sketches."""
    rolling_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("capture_date"))
        .rangeBetween(1 - days, 0)
    )
    merged_df = daily_sketches.withColumn(
        "sketch", F.hll_union_agg("sketch").over(rolling_window)
    )
    return merged_df.select(
        "region",
        "capture_date",
        _estimate_distinct_count(F.col("sketch")).alias(f"listings_{days}d"),
    )


def approx_price_percentiles(cards: DataFrame) -> DataFrame:
    """Estimate price percentiles across all cards, per city and overall. Overall rows have an empty ``city``."""
    cents = (F.col("amount") * 100).cast("bigint")
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in PERCENTILES])
    )
    return (
        complete_cards(cards, "city", "amount")
        .dropna()
        .groupBy("city", _merge_bucket())
        .agg(
            F.count("*").alias("cards"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("city")
        .agg(
            F.sum("cards").alias("cards"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .fillna("", "city")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles)).alias(
                "percent", "cents"
            ),
        )
        .select(
            "city",
            "percent",
            "cards",
            (F.col("cents") * F.lit(CENT)).cast(AMOUNT_TYPE).alias("estimate"),
        )
    )


def approx_frequent_locations(cards: DataFrame) -> DataFrame:
    """Return locations that appear on roughly 0.5% of cards or more, with estimated counts."""
    sketch = F.expr(f"approx_top_k_accumulate(location, {FREQUENT_MAX_ITEMS_TRACKED})")
    # At most 1 / FREQUENT_MIN_SUPPORT values can meet the threshold; double that to allow for estimation error.
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENT_MAX_ITEMS_TRACKED}), {int(2 / FREQUENT_MIN_SUPPORT)})"
    )
    return (
        cards.where(F.col("location") != "")
        .groupBy(_merge_bucket())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        # Group by a constant: a global aggregation would also run the combine on empty partitions and fail.
        .groupBy(F.lit(True).alias("all_lanes"))
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("rows", F.inline("top").alias("location", "cards"))
        .where(F.col("cards") >= FREQUENT_MIN_SUPPORT * F.col("rows"))
        .drop("rows")
    )
