"""Select listing sightings (cards with a listing ID) and the derived columns used by reports.

Callers request card fields or entries of ``DERIVED_COLUMNS`` by name. Only the required source fields are
read and shuffled, and when cards are deduplicated to one per listing, only the selected card is parsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.brokers import firm_of
from lotline.functions.land import lot_area_of
from lotline.functions.links import listing_id_of
from lotline.functions.places import city_of, neighborhood_of
from lotline.functions.prices import parse_price
from lotline.functions.property_types import base_type_of
from lotline.functions.rooms import bathrooms_of, bedrooms_of
from lotline.functions.times import utc_date
from lotline.operators.columns import with_columns_once
from lotline.operators.listings import filter_complete_cards
from lotline.operators.skew import HotKeys, earliest_per_key, latest_per_key
from lotline.schemas import CARD_ORDER

# Maps each derived column to its transform function and source card fields.
DERIVED_COLUMNS = {
    "amount": (parse_price, ["price"]),
    "neighborhood": (neighborhood_of, ["location"]),
    "city": (city_of, ["location"]),
    "base_type": (base_type_of, ["type_1"]),
    "bedrooms": (bedrooms_of, ["rooms"]),
    "bathrooms": (bathrooms_of, ["rooms"]),
    "area_m2": (lot_area_of, ["title"]),
    "firm": (firm_of, ["link", "broker_alt"]),
    "capture_date": (utc_date, ["captured_at"]),
}


def derived_column(name: str) -> Column:
    """Return the expression for the named derived column."""
    transform, source_fields = DERIVED_COLUMNS[name]
    return transform(*map(F.col, source_fields)).alias(name)


def select_card_columns(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each card, computing any derived columns among them."""
    return with_columns_once(
        cards,
        **{name: derived_column(name) for name in columns if name in DERIVED_COLUMNS},
    ).select(*columns)


def _get_source_fields(columns: tuple[str, ...]) -> list[str]:
    return list(
        dict.fromkeys(
            field
            for name in columns
            for field in (
                DERIVED_COLUMNS[name][1] if name in DERIVED_COLUMNS else [name]
            )
        )
    )


def with_listing_id(df: DataFrame) -> DataFrame:
    """Add ``listing_id``, parsed from ``link``, to cards or probes and drop rows without one."""
    return with_columns_once(df, listing_id=listing_id_of(F.col("link"))).where(
        F.col("listing_id").isNotNull()
    )


def find_hot_listings(*dfs: DataFrame) -> HotKeys:
    """Detect skewed listing IDs across DataFrames of cards or probes. Only the ``link`` column is read."""
    links_df = reduce(DataFrame.union, (df.select("link") for df in dfs))
    return HotKeys.find(with_listing_id(links_df), ["listing_id"])


def complete_cards(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from every complete card, including cards without a listing ID."""
    return select_card_columns(filter_complete_cards(cards), *columns)


def sightings(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` from every complete card that has a listing ID."""
    return select_card_columns(
        with_listing_id(filter_complete_cards(cards)), "listing_id", *columns
    )


def latest_cards(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` from the latest complete card of each listing."""
    sightings_df = with_listing_id(filter_complete_cards(cards))
    return select_card_columns(
        latest_per_key(
            sightings_df, ["listing_id"], CARD_ORDER, _get_source_fields(columns)
        ),
        "listing_id",
        *columns,
    )


def earliest_cards(cards: DataFrame, *columns: str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` from the earliest complete card of each listing."""
    sightings_df = with_listing_id(filter_complete_cards(cards))
    return select_card_columns(
        earliest_per_key(
            sightings_df, ["listing_id"], CARD_ORDER, _get_source_fields(columns)
        ),
        "listing_id",
        *columns,
    )


def select_city_and_price(cards: DataFrame) -> DataFrame:
    """Select ``City`` and ``Price``, the only listing columns the city report needs, from every complete card."""
    return complete_cards(cards, "city", "price").toDF("City", "Price")
