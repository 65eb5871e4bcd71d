"""Job entry points for the approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.estimates import sketches
from lotline.session import resolve_output_dir
from lotline.sources.tables import read_cards, read_search_areas, save_table


def approx_city_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and firm counts per city over the full history."""
    return sketches.approx_city_listings(read_cards(spark, data_dir))


def approx_rolling_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = sketches.WINDOW_DAYS,
) -> DataFrame:
    """Write ``daily_sketches`` and use them to estimate distinct listings per region over a rolling window."""
    daily_sketches = sketches.build_daily_listing_sketches(
        read_cards(spark, data_dir), read_search_areas(spark, data_dir)
    )
    saved_sketches = save_table(
        daily_sketches,
        f"{resolve_output_dir(spark, output_dir, 'rolling')}/daily_sketches",
    )
    return sketches.estimate_rolling_listings(saved_sketches, days)


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per city and overall, across all sightings."""
    return sketches.approx_price_percentiles(read_cards(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent locations on result pages, with approximate counts."""
    return sketches.approx_frequent_locations(read_cards(spark, data_dir))
