"""Comparable listings: similar homes in the same neighborhood that are closest in price.

A single neighborhood can hold a large share of all listings, so this avoids a skewed pairwise self-join.
Listings with the same amount are grouped into a price level. A level's nearest homes are within a few levels
on either side, so they are computed once per level and joined back to its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import AMOUNT_TYPE
from lotline.operators.ordering import OrderedGroups
from lotline.operators.sightings import latest_cards
from lotline.operators.skew import join_lookup, top_n_per_key
from lotline.session import materialize

COMPARABLE_KEYS = ("city", "neighborhood", "base_type", "bedrooms")
PRICE_LEVEL_KEYS = (*COMPARABLE_KEYS, "amount")


def comparable_listings(cards: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` comparable homes closest in price to each listing, breaking ties by the smaller id."""
    listings = materialize(
        latest_cards(cards, *PRICE_LEVEL_KEYS).dropna().where(F.col("amount") > 0)
    )
    comparables = F.filter(
        "nearest", lambda home: home["comparable_id"] != F.col("listing_id")
    )
    return (
        join_lookup(listings, _nearest_per_level(listings, count), PRICE_LEVEL_KEYS)
        .select(
            "listing_id",
            F.posexplode(F.slice(comparables, 1, count)).alias("index", "home"),
        )
        .select(
            "listing_id",
            (F.col("index") + 1).alias("position"),
            "home.comparable_id",
            "home.price_gap",
        )
    )


def _nearest_per_level(listings: DataFrame, count: int) -> DataFrame:
    """Find the ``nearest`` homes per price level, keeping ``count + 1`` because a listing may match itself."""
    levels = (
        top_n_per_key(listings, PRICE_LEVEL_KEYS, ["listing_id"], count + 1)
        .groupBy(*PRICE_LEVEL_KEYS)
        .agg(F.collect_list(F.struct("listing_id", "amount")).alias("homes"))
    )
    with_neighbors = OrderedGroups.of(
        materialize(levels), COMPARABLE_KEYS, ["amount"]
    ).rows_with_neighbors("homes", count)

    def to_candidate(home: Column) -> Column:
        gap = (home["amount"] - F.col("amount")).cast(AMOUNT_TYPE)
        return F.struct(
            F.abs(gap).alias("distance"),
            home["listing_id"].alias("comparable_id"),
            gap.alias("price_gap"),
        )

    nearest = F.slice(
        F.sort_array(F.transform(F.flatten("neighbors"), to_candidate)), 1, count + 1
    )
    return with_neighbors.select(*PRICE_LEVEL_KEYS, nearest.alias("nearest"))
