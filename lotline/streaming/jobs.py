"""Backfill entry points: each replays the stored tables through one streaming job and returns its published output.

Rerun a job with the same ``output_dir`` to incrementally process the rows added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.layout import SITE_NAME
from lotline.session import resolve_output_dir
from lotline.streaming.cities import CitySummary, DailyCityCounts
from lotline.streaming.listings import NewListings, PagesToListings, PriceDrops
from lotline.streaming.monitoring import CrawlSessions, ProbeMatches

STREAM_JOBS = {
    "pages_to_listings": PagesToListings,
    "city_summary": CitySummary,
    "new_listings": NewListings,
    "daily_city_counts": DailyCityCounts,
    "price_drops": PriceDrops,
    "crawl_sessions": CrawlSessions,
    "probe_matches": ProbeMatches,
}


def stream_pages_to_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_name: str = SITE_NAME,
    copy: bool = False,
) -> DataFrame:
    """Extract and clean listings from result pages as they arrive, and append them to a table."""
    return PagesToListings(
        spark, resolve_output_dir(spark, output_dir, "stream"), site_name, copy
    ).backfill(data_dir)


def stream_city_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the city report incrementally as cards arrive, without rereading earlier data."""
    return CitySummary(spark, resolve_output_dir(spark, output_dir, "stream")).backfill(
        data_dir
    )


def stream_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each listing exactly once, when it first arrives."""
    return NewListings(spark, resolve_output_dir(spark, output_dir, "stream")).backfill(
        data_dir
    )


def stream_daily_city_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate card count and mean price by city and day, dropping duplicates and quarantining very late cards."""
    return DailyCityCounts(
        spark, resolve_output_dir(spark, output_dir, "stream")
    ).backfill(data_dir)


def stream_price_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a watch list of listings priced at least five percent below their highest price."""
    return PriceDrops(spark, resolve_output_dir(spark, output_dir, "stream")).backfill(
        data_dir
    )


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect stalls in running crawls by splitting each crawl into sessions of continuous capture activity."""
    return CrawlSessions(
        spark, resolve_output_dir(spark, output_dir, "stream")
    ).backfill(data_dir)


def stream_probe_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming detail page probes to cards from the preceding hour to detect broken links immediately."""
    return ProbeMatches(
        spark, resolve_output_dir(spark, output_dir, "stream")
    ).backfill(data_dir)
