"""Asking-price indexes and trends per city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.prices import is_plausible_price, safe_divide
from lotline.functions.times import utc_month_start
from lotline.operators.sightings import earliest_cards, derived_column, sightings
from lotline.operators.skew import latest_per_key
from lotline.schemas import CARD_ORDER

INDEX_BASE = 100
# A price that more than doubles or halves month over month is treated as a data entry error.
MAX_MONTHLY_PRICE_RATIO = 2

TREND_ORIGIN = date(2024, 1, 1)
MIN_TREND_LISTINGS = 10


def matched_price_index(cards: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per city from listings observed in consecutive months.

    Each listing is compared only with itself, so changes in the property mix do not affect the index.
    """
    amount = F.col("amount")
    month = F.col("month_start")
    priced_df = sightings(cards, *CARD_ORDER, "amount", "location").where(amount > 0)
    priced_df = priced_df.withColumn(
        "month_start", utc_month_start(F.col("captured_at"))
    )
    monthly_prices = latest_per_key(
        priced_df, ["listing_id", "month_start"], CARD_ORDER, ["amount", "location"]
    )

    listing_window = Window.partitionBy("listing_id").orderBy(month)
    lagged_amount = F.when(
        F.lag(month).over(listing_window) == F.add_months(month, -1),
        F.lag(amount).over(listing_window),
    )
    previous_amount = F.col("before")
    cumulative_window = Window.partitionBy("city").orderBy(month)
    return (
        monthly_prices.select(
            derived_column("city"), month, amount, lagged_amount.alias("before")
        )
        .dropna()
        .where(
            (amount <= MAX_MONTHLY_PRICE_RATIO * previous_amount)
            & (previous_amount <= MAX_MONTHLY_PRICE_RATIO * amount)
        )
        .groupBy("city", month)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.log(safe_divide(amount, previous_amount))).alias("log_ratio"),
        )
        .withColumn("monthly_ratio", F.exp("log_ratio"))
        .withColumn(
            "price_index",
            INDEX_BASE * F.exp(F.sum("log_ratio").over(cumulative_window)),
        )
        .drop("log_ratio")
    )


def city_price_trend(cards: DataFrame, origin: date = TREND_ORIGIN) -> DataFrame:
    """Fit a per-city least-squares regression to the log initial prices of new house listings.

    ``fitted_price`` is the predicted price on the ``origin`` date, and ``growth_30d`` is the 30-day growth factor.
    """
    day_offset = F.datediff("capture_date", F.lit(origin))
    log_price = F.log("amount")
    return (
        earliest_cards(cards, "city", "base_type", "amount", "capture_date")
        .dropna()
        .where((F.col("base_type") == "Casa") & is_plausible_price(F.col("amount")))
        .groupBy("city")
        .agg(
            F.count("*").alias("listings"),
            F.exp(F.regr_intercept(log_price, day_offset)).alias("fitted_price"),
            F.exp(30 * F.regr_slope(log_price, day_offset)).alias("growth_30d"),
            (F.min(day_offset) < F.max(day_offset)).alias("spans_days"),
        )
        .where((F.col("listings") >= MIN_TREND_LISTINGS) & F.col("spans_days"))
        .drop("spans_days")
    )
