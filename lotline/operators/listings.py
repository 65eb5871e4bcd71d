"""Transform cards into raw and then cleaned listings. Every step is a filter or projection, so there is no shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotline.functions.brokers import extract_broker, clean_broker, strip_site_name
from lotline.functions.places import fill_location, split_location
from lotline.functions.property_types import clean_type
from lotline.functions.rooms import bathrooms_of, bedrooms_of
from lotline.operators.extract import read_result_pages
from lotline.operators.layout import SITE_LAYOUT, SITE_NAME, PageLayout
from lotline.schemas import (
    BASIC_COLUMNS,
    CARD_FIELDS,
    LISTING_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_FIELDS,
)

# Metrics collected by ``observe_cards``. A card missing several fields is counted once for each missing field.
CARD_METRICS = (
    "pages",
    "pages_without_cards",
    "cards",
    "skipped_cards",
    *(f"no_{name}" for name in REQUIRED_FIELDS),
)


def is_complete(card: Column | None = None) -> Column:
    """Check that all required fields of the row, or of the ``card`` struct, are non-null. Empty strings pass."""
    not_null_checks = [
        (F.col(name) if card is None else card[name]).isNotNull()
        for name in REQUIRED_FIELDS
    ]
    return reduce(and_, not_null_checks)


def count_complete(cards: Column) -> Column:
    """Count the complete cards in a page's card array, returning 0 if the array is null."""
    return F.coalesce(
        F.array_size(F.filter(cards, lambda card: is_complete(card))), F.lit(0)
    )


def observe_cards(pages: DataFrame, observation: Observation | str | None) -> DataFrame:
    """Collect ``CARD_METRICS`` on extracted pages so that no card is dropped silently.

    This adds no extra scan or shuffle. A batch DataFrame reports to an ``Observation`` on its first action, and a
    streaming DataFrame reports each micro-batch in its query progress, under the given name.
    """
    if observation is None:
        return pages
    cards = F.coalesce(F.array_size("cards"), F.lit(0))
    null_counts = [
        cards - F.array_size(F.array_compact(F.col("cards")[name]))
        for name in REQUIRED_FIELDS
    ]
    page_counts = [
        F.lit(1),
        (cards == 0).cast("int"),
        cards,
        cards - count_complete(F.col("cards")),
        *null_counts,
    ]
    totals = [
        F.coalesce(F.sum(count), F.lit(0)).alias(name)
        for name, count in zip(CARD_METRICS, page_counts)
    ]
    return pages.observe(observation, *totals)


def card_counts(spark: SparkSession, metrics: Mapping[str, int]) -> DataFrame:
    """Return the metrics collected by ``observe_cards`` as a single-row DataFrame."""
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(metrics[name]).cast("bigint").alias(name) for name in CARD_METRICS)
    )


def filter_complete_cards(cards: DataFrame) -> DataFrame:
    """Drop cards that are missing a required field."""
    return cards.where(is_complete())


def combine_types(cards: DataFrame, all_tables: bool = False) -> DataFrame:
    """Add ``Type`` by concatenating ``type_1`` and, if present, ``type_2`` with a space.

    Saved listings only include the second type for cards in table 2. Set ``all_tables`` to include it for every table.
    """
    second_type = (
        F.col("type_2")
        if all_tables
        else F.when(F.col("table_no") == 2, F.col("type_2"))
    )
    return cards.withColumn("Type", F.concat_ws(" ", "type_1", second_type))


def attribute_broker(cards: DataFrame) -> DataFrame:
    """Add ``Broker``: ``Multiple Sellers`` for a shared ad, else the logo's text, else ``No Broker``."""
    return cards.withColumn(
        "Broker", extract_broker(F.col("link"), F.col("broker_alt"))
    )


def to_raw_listings(
    cards: DataFrame, basic: bool = False, all_tables: bool = False
) -> DataFrame:
    """Filter to complete cards and replace their fields with the seven raw listing columns.

    Set ``basic`` for the six-column schema, which uses only the first type and omits the broker.
    """
    complete_df = filter_complete_cards(cards)
    if basic:
        return as_listing_columns(
            complete_df.withColumn("Type", F.col("type_1")), BASIC_COLUMNS
        )
    return as_listing_columns(
        attribute_broker(combine_types(complete_df, all_tables)), RAW_COLUMNS
    )


def as_listing_columns(cards: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rename card fields to their listing column names, move ``columns`` last and drop the remaining card fields."""
    renamed_df = cards.withColumnsRenamed(
        {name.lower(): name for name in columns if name.lower() in CARD_FIELDS}
    )
    return renamed_df.select(*cards.drop(*CARD_FIELDS, *columns).columns, *columns)


def clean_listings(raw_df: DataFrame, site_name: str = SITE_NAME) -> DataFrame:
    """Transform the seven raw columns into the eleven listing columns, placing any other columns first.

    Normalizes the type and broker, parses room counts and splits the location. No rows are dropped.
    """
    location = fill_location(F.col("Location"))
    neighborhood, city = split_location(location)
    cleaned_columns = {
        "Type": clean_type(F.col("Type")),
        "Location": location,
        "Broker": strip_site_name(clean_broker(F.col("Broker")), site_name),
        "Bedrooms": bedrooms_of(F.col("Rooms")),
        "Bathrooms": bathrooms_of(F.col("Rooms")),
        "Neighborhood": neighborhood,
        "City": city,
    }
    return raw_df.withColumns(cleaned_columns).select(
        *raw_df.drop(*LISTING_COLUMNS).columns, *LISTING_COLUMNS
    )


def cards_to_listings(cards: DataFrame, site_name: str = SITE_NAME) -> DataFrame:
    """Return one cleaned listing per complete card."""
    return clean_listings(to_raw_listings(cards), site_name)


def pages_to_listings(
    pages: DataFrame,
    layout: PageLayout = SITE_LAYOUT,
    site_name: str = SITE_NAME,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Return one cleaned listing per complete card in a batch or streaming DataFrame of pages.

    Pass ``observation`` to collect page, card and skipped card counts; see ``observe_cards``.
    """
    extracted_df = observe_cards(
        read_result_pages(pages, "cards", layout=layout), observation
    )
    return cards_to_listings(
        extracted_df.select(*pages.drop("url", "html").columns, F.inline("cards")),
        site_name,
    )


def append_listings(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )
