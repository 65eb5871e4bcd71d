"""Aggregations for the city report: listing count and mean price per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import mean_amount, parse_price, safe_divide
from lotline.operators.columns import with_columns_once
from lotline.operators.ordering import sort_and_number


def city_summary(
    listings: DataFrame,
    by: str = "City",
    group_keys: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Compute ``properties_sold`` (the listing count) and ``average_price`` per ``City``, in batch or streaming.

    Listings without a city are excluded; duplicates and listings without an amount are counted.
    ``by`` groups by another string column instead of the city, and ``group_keys`` adds grouping columns.
    With ``strict``, a non-numeric price fails the job.
    """
    return (
        listings.where(F.col(by) != "")
        .groupBy(*group_keys, by)
        .agg(
            F.count("*").alias("properties_sold"),
            mean_amount(parse_price(F.col("Price"), strict)).alias("average_price"),
        )
    )


def city_totals(
    listings: DataFrame, group_keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Pre-aggregate counts and sums by ``City`` and ``group_keys``, so several reports can share one scan.

    Non-numeric prices are counted in ``invalid_prices``, with a row for each distinct value, stored in ``example``.
    """
    parsed = with_columns_once(listings, amount=parse_price(F.col("Price"), strict))
    invalid_price = F.when(
        F.col("amount").isNull() & (F.col("Price") != ""), F.col("Price")
    )
    return (
        parsed.withColumn("example", invalid_price)
        .groupBy(*group_keys, "City", "example")
        .agg(
            F.count("*").alias("listings"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            F.count("example").alias("invalid_prices"),
        )
    )


def summarize_city_totals(
    totals: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up the output of ``city_totals`` into the equivalent ``city_summary``."""
    average_price = safe_divide(F.sum("total"), F.sum("amounts")).alias("average_price")
    grouped = totals.where(F.col("City") != "").groupBy(*group_keys, "City")
    return grouped.agg(F.sum("listings").alias("properties_sold"), average_price)


def listings_per_city(listings: DataFrame) -> DataFrame:
    """Return the data for the listing count chart. Prices are not parsed."""
    return city_summary(listings).select("City", "properties_sold")


def average_price_per_city(listings: DataFrame) -> DataFrame:
    """Return the data for the mean price chart."""
    return city_summary(listings).select("City", "average_price")


def sort_by_city(summary: DataFrame) -> DataFrame:
    """Sort by ``City`` in code point order, as used in the report's table and charts."""
    return summary.orderBy("City")


def number_cities(summary: DataFrame) -> DataFrame:
    """Sort by ``City`` and add a 1-based ``position`` column."""
    return sort_and_number(summary, ["City"]).withColumn(
        "position", F.col("position").cast("int")
    )
