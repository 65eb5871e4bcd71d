"""Job entry points for the history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.history import changes, price_trends, probes, supply
from lotline.session import resolve_output_dir
from lotline.sources.tables import read_cards, read_crawls, read_probes, save_table


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in a listing's asking price between sightings."""
    return changes.price_changes(read_cards(spark, data_dir))


def broker_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing handovers between firms, and how many coincided with a price cut."""
    return changes.broker_handovers(read_cards(spark, data_dir))


def republished_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find old listings that were republished to return to the top of newest-first results."""
    return changes.republished_listings(read_cards(spark, data_dir))


def crawl_to_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added, dropped, kept and repriced between consecutive crawls of each search."""
    return changes.crawl_to_crawl_changes(
        read_cards(spark, data_dir), read_crawls(spark, data_dir)
    )


def daily_city_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city report for each historical date, using point-in-time prices."""
    return supply.daily_city_inventory(read_cards(spark, data_dir))


def weekly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings per city and week, with the week-over-week change and a four-week moving average."""
    return supply.weekly_new_listings(read_cards(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for listing time on market by property type."""
    return supply.time_on_market(read_cards(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly asking-price index per city that controls for changes in the property mix."""
    return price_trends.matched_price_index(read_cards(spark, data_dir))


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city trend to the initial asking prices of new house listings."""
    return price_trends.city_price_trend(read_cards(spark, data_dir))


def card_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card with its detail page's last-modified timestamp as known at capture time."""
    return probes.card_freshness(
        read_cards(spark, data_dir), read_probes(spark, data_dir)
    )


def dead_links_still_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that still appeared in search results after their detail page was removed."""
    return probes.dead_links_still_shown(
        read_cards(spark, data_dir), read_probes(spark, data_dir)
    )


def detail_fetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``fetch_queue`` of detail pages for listings never checked or changed since their last check."""
    queue = probes.detail_fetch_queue(
        read_cards(spark, data_dir), read_probes(spark, data_dir)
    )
    return save_table(
        queue, f"{resolve_output_dir(spark, output_dir, 'queue')}/fetch_queue"
    )
