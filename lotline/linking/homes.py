"""Detection of duplicate listings that advertise the same home under different IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import (
    MIN_PLAUSIBLE_PRICE,
    is_plausible_price,
    mean_amount,
)
from lotline.functions.text import strip_text
from lotline.operators.graphs import connected_components_by_key
from lotline.operators.sightings import latest_cards
from lotline.operators.skew import join_large, join_large_lookup
from lotline.session import materialize

# Shorter titles, such as "Casa en Fenento", are shared by unrelated homes.
MIN_DISTINCTIVE_TITLE_LENGTH = 20


def cross_posted_homes(cards: DataFrame) -> DataFrame:
    """Find homes listed by at least two firms with the same location, type, room counts and price."""
    match_keys = (
        "neighborhood",
        "city",
        "base_type",
        "bedrooms",
        "bathrooms",
        "amount",
    )
    return (
        latest_cards(cards, *match_keys, "firm")
        .dropna()
        .where(F.col("amount") >= MIN_PLAUSIBLE_PRICE)
        .groupBy(*match_keys)
        .agg(
            F.min("listing_id").alias("first_listing_id"),
            F.count("*").alias("listings"),
            F.count_distinct("firm").alias("firms"),
        )
        .where(F.col("firms") > 1)
        .select(
            "first_listing_id", "neighborhood", "city", "amount", "listings", "firms"
        )
    )


def same_property_groups(cards: DataFrame) -> DataFrame:
    """Assign each listing a ``property_id`` (the smallest listing ID for its home) and a ``group_size``.

    Two listings match if they have the same location, type and rooms, plus either the same price or the
    same distinctive title. Matches are transitive.
    """
    listings, components = _link_duplicate_listings(cards)
    group_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    members = join_large_lookup(components, group_sizes, ["root"]).unionByName(
        group_sizes.withColumn("node", F.col("root"))
    )
    return join_large(listings, members, ["node"], "left").select(
        F.col("node").alias("listing_id"),
        F.coalesce("root", "node").alias("property_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def home_city_summary(cards: DataFrame) -> DataFrame:
    """Return each city's listing count, distinct home count and mean of each home's lowest plausible price."""
    listings, components = _link_duplicate_listings(cards)
    plausible_price = F.when(is_plausible_price(F.col("amount")), F.col("amount"))
    return (
        join_large(listings, components, ["node"], "left")
        .groupBy("city", F.coalesce("root", "node").alias("property_id"))
        .agg(F.count("*").alias("ads"), F.min(plausible_price).alias("lowest"))
        .groupBy("city")
        .agg(
            F.sum("ads").alias("listings"),
            F.count("*").alias("homes"),
            mean_amount(F.col("lowest")).alias("average_price"),
        )
    )


def _link_duplicate_listings(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listings with non-null blocking keys as ``node`` rows, and each non-root node's component ``root``."""
    blocking_keys = ("neighborhood", "city", "base_type", "rooms")
    listings = latest_cards(cards, *blocking_keys, "amount", "title").dropna(
        subset=blocking_keys
    )
    normalized_title = F.lower(strip_text(F.col("title")))
    listings = materialize(
        listings.withColumnRenamed("listing_id", "node").withColumn(
            "title", normalized_title
        )
    )
    match_values = F.array(
        F.when(F.col("amount") >= MIN_PLAUSIBLE_PRICE, F.col("amount").cast("string")),
        F.when(F.char_length("title") >= MIN_DISTINCTIVE_TITLE_LENGTH, F.col("title")),
    )
    node_keys = listings.select(
        "node", *blocking_keys, F.posexplode(match_values).alias("kind", "clue")
    ).dropna(subset="clue")
    return listings, connected_components_by_key(
        node_keys, [*blocking_keys, "kind", "clue"]
    )
