"""Job entry points that run the market reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.market import comparables, outliers, places, prices
from lotline.sources.tables import read_cards, read_search_areas


def distinct_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings by city, counting each listing once at its latest price."""
    return places.distinct_city_summary(read_cards(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listing count and mean price by city, municipality, region and overall."""
    return places.region_rollup(
        read_cards(spark, data_dir), read_search_areas(spark, data_dir)
    )


def city_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot listing counts by city and property type."""
    return places.city_type_matrix(read_cards(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """List each city's most expensive neighborhoods by median asking price."""
    return places.top_neighborhoods(read_cards(spark, data_dir), count)


def broker_market_share(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each city's top firms by market share, along with its market concentration."""
    return places.broker_market_share(read_cards(spark, data_dir), count)


def city_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of asking prices by city and property type."""
    return prices.city_price_quartiles(read_cards(spark, data_dir))


def price_bands_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of listings by price band for each bedroom count."""
    return prices.price_bands_by_bedrooms(read_cards(spark, data_dir))


def repossession_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of repossessed and other listings."""
    return prices.repossession_discount(read_cards(spark, data_dir))


def land_price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square metre of land, using lot sizes parsed from titles."""
    return prices.land_price_per_area(read_cards(spark, data_dir))


def title_word_premiums(
    spark: SparkSession, data_dir: str, min_listings: int = 10
) -> DataFrame:
    """Compute each title word's price premium relative to the median for the city and property type."""
    return prices.title_word_premiums(read_cards(spark, data_dir), min_listings)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag placeholder and mistyped prices that distort the city averages."""
    return outliers.price_outliers(read_cards(spark, data_dir))


def clipped_city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean price, iteratively removing outliers such as placeholder prices."""
    return outliers.clipped_city_average(read_cards(spark, data_dir))


def comparable_listings(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the similar homes in each listing's neighborhood that are closest in price."""
    return comparables.comparable_listings(read_cards(spark, data_dir), count)
