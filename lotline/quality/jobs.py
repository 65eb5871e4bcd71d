"""Job entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.crawls import DEFAULT_PAGE_LIMIT
from lotline.quality import cities, crawls, deliveries, drift, fields, recovery
from lotline.schemas import TABLE_BY_DELIVERY_FORMAT, POSITION_COLUMNS
from lotline.session import resolve_output_dir
from lotline.sources.folders import publish
from lotline.sources.layout_files import read_layout
from lotline.sources.tables import (
    read_captures,
    read_cards,
    read_crawls,
    read_exports,
    read_search_areas,
    read_table,
    save_table,
)


def validate_prices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each card's price and report the reason for any failure; strict mode fails on an invalid price."""
    return fields.validate_prices(read_cards(spark, data_dir), strict)


def rejected_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cards that ingestion skips to ``quarantine``, along with their missing fields."""
    job_dir = resolve_output_dir(spark, output_dir, "rejected")
    rejected = save_table(
        fields.rejected_cards(read_cards(spark, data_dir)), f"{job_dir}/quarantine"
    )
    return rejected.select("card_id", *POSITION_COLUMNS, "missing_fields")


def recover_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the bedroom and bathroom counts that all-or-nothing room parsing loses."""
    return fields.recover_room_counts(read_cards(spark, data_dir))


def card_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card text fields for null, empty, whitespace-padded and overlong values."""
    return fields.card_field_profile(read_cards(spark, data_dir))


def match_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city spelling variants that fragment the report, and suggest the closest known city."""
    return cities.match_unknown_cities(
        read_cards(spark, data_dir), read_search_areas(spark, data_dir)
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the crawl log with the delivered cards: failed runs, missing pages, late and duplicate rows."""
    return crawls.crawl_completeness(
        read_crawls(spark, data_dir), read_cards(spark, data_dir)
    )


def repeats_within_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings duplicated within a crawl, usually because they shifted to the next page."""
    return crawls.repeats_within_crawl(read_cards(spark, data_dir))


def coverage_by_page_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of listings each page limit would cover, to help tune the limit."""
    return crawls.coverage_by_page_limit(
        read_cards(spark, data_dir), read_crawls(spark, data_dir)
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each crawl's pagination links and report how many captured pages are reached and why the chain ends."""
    return crawls.follow_next_links(
        read_crawls(spark, data_dir), read_captures(spark, data_dir)
    )


def layout_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the site's markup from daily extraction metrics."""
    return drift.layout_drift_by_day(read_captures(spark, data_dir))


def recover_drifted_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout_file: str | None = None,
) -> DataFrame:
    """Recover the cards skipped after a markup change by inferring the new field paths from known listings.

    Writes the paths and their vote counts to ``learned_paths``, and layouts for ``scrape_with_layouts`` to
    ``layouts``. Pass ``layout_file`` if the current layout differs from the site's original.
    """
    layout = read_layout(spark, layout_file)
    job_dir = resolve_output_dir(spark, output_dir, "recovery")
    result = recovery.recover_drifted_cards(
        read_captures(spark, data_dir), read_cards(spark, data_dir), layout
    )
    save_table(result.learned_paths, f"{job_dir}/learned_paths")
    publish(result.layouts, f"{job_dir}/layouts", "json")
    return result.cards


def broker_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the firm names that cleaning truncates or leaves with part of a license number."""
    return fields.broker_cleaning_audit(read_cards(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings exclusive to each saved search, to show which searches are worth crawling."""
    return crawls.search_overlap(
        read_cards(spark, data_dir), read_crawls(spark, data_dir)
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawls of any type that delivered no data, used the wrong format, or were never logged."""
    tables = {
        fmt: read_table(spark, data_dir, table)
        for fmt, table in TABLE_BY_DELIVERY_FORMAT.items()
    }
    return deliveries.delivery_reconciliation(read_crawls(spark, data_dir), tables)


def capture_usage(
    spark: SparkSession, data_dir: str, max_pages: int = DEFAULT_PAGE_LIMIT
) -> DataFrame:
    """Report whether the scrape uses each captured page, and the reason if it is skipped."""
    return deliveries.capture_usage(read_captures(spark, data_dir), max_pages)


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV exports for malformed records, non-numeric prices and duplicate files."""
    return deliveries.export_audit(read_exports(spark, data_dir))
