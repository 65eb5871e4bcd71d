"""Jobs that build listings from cards already extracted by a crawler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import crawls
from lotline.operators.layout import SITE_LAYOUT, SITE_NAME
from lotline.operators.listings import cards_to_listings, to_raw_listings
from lotline.operators.sightings import complete_cards, latest_cards
from lotline.schemas import LISTING_COLUMNS, POSITION_COLUMNS, RAW_COLUMNS
from lotline.sources.tables import read_cards

LISTINGS_PER_RUN = crawls.DEFAULT_PAGE_LIMIT * SITE_LAYOUT.cards_per_page


def cards_to_raw_listings(
    spark: SparkSession, data_dir: str, all_tables: bool = False
) -> DataFrame:
    """Build raw listings from cards: drop incomplete cards, combine the two type fields and derive the broker."""
    listings = to_raw_listings(read_cards(spark, data_dir), all_tables=all_tables)
    return listings.select("card_id", *POSITION_COLUMNS, *RAW_COLUMNS)


def clean_listings(
    spark: SparkSession, data_dir: str, site_name: str = SITE_NAME
) -> DataFrame:
    """Build cleaned listings from cards: normalize type and broker, parse room counts and split the location."""
    return cards_to_listings(read_cards(spark, data_dir), site_name).select(
        "card_id", *LISTING_COLUMNS
    )


def crawl_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each crawl's complete cards in the order they were read."""
    cards = complete_cards(
        read_cards(spark, data_dir), "card_id", *POSITION_COLUMNS, "link"
    )
    return crawls.crawl_order(cards, tie_breakers=["card_id"]).select(
        "card_id", *POSITION_COLUMNS, "row_no", "link"
    )


def latest_listings(
    spark: SparkSession, data_dir: str, count: int = LISTINGS_PER_RUN
) -> DataFrame:
    """Return the most recently published listings, using the latest card for each."""
    listings = latest_cards(
        read_cards(spark, data_dir), "published_at", "title", "price", "location"
    )
    return crawls.latest_listings(listings, "published_at", ["listing_id"], count)
