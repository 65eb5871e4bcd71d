"""Jobs that union listings from all four delivery formats: cards, pages, records and CSV.

Each crawl uses only one format, so a report on any single source table misses most crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import summary
from lotline.operators.crawls import PAGE_KEYS, explode_page_cards
from lotline.operators.extract import read_result_pages
from lotline.operators.layout import SITE_NAME
from lotline.operators.listings import (
    append_listings,
    cards_to_listings,
    clean_listings,
)
from lotline.operators.skew import join_small_lookup, latest_per_key
from lotline.schemas import CAPTURE_ORDER, CARD_FIELDS, LISTING_COLUMNS
from lotline.session import materialize_as_table
from lotline.sources.csv_exports import (
    CLEANED,
    INDEXED,
    RAW,
    conform_legacy,
    filter_well_formed_records,
    split_exports,
)
from lotline.sources.json_records import parse_records
from lotline.sources.tables import read_captures, read_cards, read_exports, read_table


def _from_cards(cards: DataFrame, site_name: str) -> DataFrame:
    return cards_to_listings(
        cards.select("card_id", "crawl_id", "table_no", *CARD_FIELDS).distinct(),
        site_name,
    )


def _from_pages(captures: DataFrame, site_name: str) -> DataFrame:
    pages = read_result_pages(
        captures.select(*PAGE_KEYS, *CAPTURE_ORDER, "url", "html"), "cards"
    )
    return cards_to_listings(
        explode_page_cards(latest_per_key(pages, PAGE_KEYS, CAPTURE_ORDER, ["cards"])),
        site_name,
    )


def _from_records(records: DataFrame, site_name: str) -> DataFrame:
    return clean_listings(
        parse_records(records.distinct()).where("is_readable"), site_name
    )


def _from_exports(exports: DataFrame, site_name: str) -> DataFrame:
    digests = exports.select(
        "export_id", "crawl_id", F.sha2("content", 256).alias("digest")
    )
    originals = digests.groupBy("crawl_id", "digest").agg(
        F.min("export_id").alias("export_id")
    )
    duplicates = materialize_as_table(
        exports.select("export_id").join(originals, "export_id", "left_anti")
    )
    files = join_small_lookup(exports, duplicates, ["export_id"], "left_anti").select(
        "crawl_id", "content"
    )
    raw, cleaned = (
        filter_well_formed_records(split_exports(files, *layouts))
        for layouts in ([RAW], [CLEANED, INDEXED])
    )
    return append_listings(clean_listings(raw, site_name), conform_legacy(cleaned))


def all_delivered_listings(
    spark: SparkSession, data_dir: str, site_name: str = SITE_NAME
) -> DataFrame:
    """Union the cleaned listings of all crawls into one table, regardless of delivery format.

    Redelivered rows and identical files within a crawl are deduplicated, and only the latest capture of each
    page is used. A listing seen by several crawls has one row per crawl.
    """
    sources = {
        "cards": _from_cards(read_cards(spark, data_dir), site_name),
        "pages": _from_pages(read_captures(spark, data_dir), site_name),
        "records": _from_records(
            read_table(spark, data_dir, "card_records"), site_name
        ),
        "csv": _from_exports(read_exports(spark, data_dir), site_name),
    }
    return append_listings(
        *(
            df.select(F.lit(name).alias("delivered_as"), "crawl_id", *LISTING_COLUMNS)
            for name, df in sources.items()
        )
    )


def all_deliveries_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and mean price per city across all crawls and delivery formats."""
    return summary.sort_by_city(
        summary.city_summary(all_delivered_listings(spark, data_dir))
    )
