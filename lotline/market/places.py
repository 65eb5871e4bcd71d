"""Supply and price levels by neighborhood, city and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import mean_amount, safe_divide
from lotline.operators.quantiles import exact_quantiles
from lotline.operators.sightings import latest_cards
from lotline.operators.skew import top_n_per_key
from lotline.schemas import PROPERTY_TYPES
from lotline.session import materialize

LOCATION_LEVELS = ("region", "municipality", "city")
UNKNOWN_LOCATION = "Unknown"
MIN_NEIGHBORHOOD_LISTINGS = 3

TYPE_COLUMNS = {
    "casa": "Casa",
    "apartamento": "Apartamento",
    "walkup": "Apt/WalkUp",
    "multifamiliar": "MultiFamiliar",
    "solar": "Solar",
    "finca": "Finca",
    "comercial": "Comercial",
}


def distinct_city_summary(cards: DataFrame) -> DataFrame:
    """Return each city's listing count and mean, minimum and maximum price, using each listing's latest amount."""
    return (
        latest_cards(cards, "city", "amount")
        .dropna(subset="city")
        .groupBy("city")
        .agg(
            F.count("*").alias("listings"),
            F.count("amount").alias("priced_listings"),
            mean_amount(F.col("amount")).alias("average_price"),
            F.min("amount").alias("min_price"),
            F.max("amount").alias("max_price"),
        )
    )


def region_rollup(cards: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up listing count and mean price by city, municipality, region and overall.

    Search areas with no listings are included. Listings that match no search area are grouped under ``Unknown``.
    """
    city_totals = (
        latest_cards(cards, "city", "amount")
        .groupBy(F.col("city").alias("shown_city"))
        .agg(
            F.count("*").alias("listings"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("total"),
        )
    )
    joined = city_totals.join(
        areas, F.col("shown_city") == F.col("city"), "full"
    ).fillna(UNKNOWN_LOCATION, LOCATION_LEVELS)
    level = F.lit([*reversed(LOCATION_LEVELS), "total"])[F.bit_count(F.grouping_id())]
    return (
        joined.rollup(*LOCATION_LEVELS)
        .agg(
            level.alias("level"),
            F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"),
            safe_divide(F.sum("total"), F.sum("priced")).alias("average_price"),
        )
        .fillna("", LOCATION_LEVELS)
        .select("level", *LOCATION_LEVELS, "listings", "average_price")
    )


def city_type_matrix(cards: DataFrame) -> DataFrame:
    """Pivot listing counts into one row per city and one column per property type."""
    base_type = F.col("base_type")
    return (
        latest_cards(cards, "city", "base_type")
        .dropna(subset="city")
        .groupBy("city")
        .agg(
            *(
                F.count_if(base_type == type_name).alias(column)
                for column, type_name in TYPE_COLUMNS.items()
            ),
            (F.count("*") - F.count_if(base_type.isin(*PROPERTY_TYPES))).alias(
                "other_types"
            ),
            F.count("*").alias("listings"),
        )
    )


def top_neighborhoods(cards: DataFrame, count: int = 3) -> DataFrame:
    """Return each city's top ``count`` neighborhoods by exact median price, excluding those with too few listings."""
    listings = (
        latest_cards(cards, "city", "neighborhood", "amount")
        .dropna()
        .where(F.col("neighborhood") != "")
    )
    medians = exact_quantiles(listings, ["city", "neighborhood"], median_price=0.5)
    eligible = medians.where(F.col("listings") >= MIN_NEIGHBORHOOD_LISTINGS)
    ranked = top_n_per_key(
        eligible, ["city"], [F.desc("median_price"), "neighborhood"], count
    )
    return ranked.select(
        "city",
        "position",
        "neighborhood",
        "listings",
        F.col("median_price").cast("double"),
    )


def broker_market_share(cards: DataFrame, count: int = 5) -> DataFrame:
    """Return each city's top ``count`` firms by listing count, with their market share.

    ``city_concentration`` is the Herfindahl index: the sum of the squared shares of all the city's firms.
    """
    listing_count = F.col("listings")
    firm_counts = (
        latest_cards(cards, "city", "firm")
        .dropna()
        .groupBy("city", "firm")
        .agg(F.count("*").alias("listings"))
    )
    firm_counts = materialize(firm_counts)
    city_stats = firm_counts.groupBy("city").agg(
        F.sum(listing_count).alias("total"),
        (F.sum(listing_count**2) / F.sum(listing_count) ** 2).alias(
            "city_concentration"
        ),
    )
    top_firms = top_n_per_key(
        firm_counts, ["city"], [listing_count.desc(), "firm"], count
    ).join(city_stats, "city")
    share = listing_count / F.col("total")
    return top_firms.select(
        "city",
        "position",
        "firm",
        "listings",
        share.alias("share"),
        "city_concentration",
    )
