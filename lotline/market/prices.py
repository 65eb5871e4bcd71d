"""Asking price distributions and the factors associated with higher or lower prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.prices import MIN_PLAUSIBLE_PRICE, mean_amount, safe_divide
from lotline.functions.property_types import is_repossessed
from lotline.functions.text import distinct_words
from lotline.operators.quantiles import exact_quantiles
from lotline.operators.sightings import latest_cards, select_card_columns
from lotline.operators.skew import join_lookup
from lotline.schemas import LAND_TYPES
from lotline.session import materialize

# Listings with the same values in these columns form a peer group.
PEER_GROUP_KEYS = ("city", "base_type")

BAND_WIDTH = 50_000
TOP_BAND = 1_000_000


def with_peer_median(listings: DataFrame) -> DataFrame:
    """Add each listing's peer group size (``peers``, including itself) and exact median amount (``peer_median``)."""
    listings = materialize(listings)
    medians = exact_quantiles(
        listings, PEER_GROUP_KEYS, peer_median=0.5
    ).withColumnRenamed("listings", "peers")
    return join_lookup(listings, medians, PEER_GROUP_KEYS)


def city_price_quartiles(cards: DataFrame) -> DataFrame:
    """Compute exact price quartiles by city and property type."""
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    group_stats = exact_quantiles(
        latest_cards(cards, *PEER_GROUP_KEYS, "amount").dropna(),
        PEER_GROUP_KEYS,
        **quartiles,
    )
    return group_stats.withColumns(
        {name: F.col(name).cast("double") for name in quartiles}
    )


def price_bands_by_bedrooms(cards: DataFrame) -> DataFrame:
    """Build a price histogram with cumulative shares for each bedroom count. The top band has no upper bound."""
    amount = F.col("amount")
    band = F.least(amount - amount % BAND_WIDTH, F.lit(TOP_BAND)).cast("bigint")
    window = Window.partitionBy("bedrooms")
    cumulative_share = F.sum("listings").over(window.orderBy("band_from")) / F.sum(
        "listings"
    ).over(window)
    return (
        latest_cards(cards, "bedrooms", "amount")
        .dropna()
        .groupBy("bedrooms", band.alias("band_from"))
        .agg(F.count("*").alias("listings"))
        .withColumn("cumulative_share", cumulative_share)
    )


def repossession_discount(cards: DataFrame) -> DataFrame:
    """Compare mean prices of repossessed and other listings for each city and type with at least one repossession.

    ``hidden_repo`` counts repossessions from card table 1, whose secondary type is omitted from saved listings.
    """
    amount = F.col("amount")
    repossessed = is_repossessed(F.col("type_2"))
    return (
        latest_cards(cards, *PEER_GROUP_KEYS, "amount", "type_2", "table_no")
        .dropna(subset=PEER_GROUP_KEYS)
        .where(amount > 0)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            F.count_if(repossessed).alias("repo_listings"),
            F.count_if(repossessed & (F.col("table_no") == 1)).alias("hidden_repo"),
            F.count_if(~repossessed).alias("other_listings"),
            mean_amount(F.when(repossessed, amount)).alias("repo_average"),
            mean_amount(F.when(~repossessed, amount)).alias("other_average"),
        )
        .where(F.col("repo_listings") > 0)
        .withColumn(
            "price_ratio", safe_divide(F.col("repo_average"), F.col("other_average"))
        )
    )


def land_price_per_area(cards: DataFrame) -> DataFrame:
    """Compute the price per square metre for land listings whose title includes the lot size."""
    amount, area = F.col("amount"), F.col("area_m2")
    land = latest_cards(cards, "base_type", "location", "price", "title").where(
        F.col("base_type").isin(*LAND_TYPES)
    )
    valid_land = select_card_columns(
        land, "listing_id", "city", "amount", "area_m2"
    ).where((amount > 0) & (area > 0))
    return valid_land.withColumn("price_per_m2", safe_divide(amount, area))


def title_word_premiums(cards: DataFrame, min_listings: int = 10) -> DataFrame:
    """For each title word, compute the geometric mean of its listings' ratios of price to peer group median."""
    listings = (
        latest_cards(cards, *PEER_GROUP_KEYS, "amount", "title")
        .dropna()
        .where(F.col("amount") >= MIN_PLAUSIBLE_PRICE)
    )
    return (
        with_peer_median(listings)
        .withColumn(
            "log_relative", F.log(safe_divide(F.col("amount"), F.col("peer_median")))
        )
        .withColumn("word", F.explode(distinct_words(F.col("title"))))
        .groupBy("word")
        .agg(
            F.count("*").alias("listings"),
            F.exp(F.avg("log_relative")).alias("premium"),
        )
        .where(F.col("listings") >= min_listings)
    )
