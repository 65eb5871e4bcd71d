"""Listing supply over time: new, active and ended listings.

Rows are aggregated by day or week before any window function, so the date range bounds each window's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.prices import safe_divide
from lotline.functions.times import utc_date, utc_week_start
from lotline.operators.sightings import earliest_cards, derived_column, sightings
from lotline.operators.skew import latest_per_key
from lotline.schemas import CARD_ORDER
from lotline.session import materialize

MOVING_AVERAGE_WEEKS = 4
# A listing that has not been seen for longer than this is considered off the market.
ENDED_AFTER_DAYS = 28


def daily_city_inventory(cards: DataFrame) -> DataFrame:
    """Return the active listing count and average price per city and day, using prices as of that day.

    To avoid exploding listings to one row per active day, each sighting contributes only a delta,
    and a cumulative sum per city turns the deltas into inventory levels.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    measures = ("listings", "priced", "total")
    inventory = _compute_daily_deltas(cards).withColumns(
        {
            name: F.sum(F.col(f"{name}_in") - F.col(f"{name}_out")).over(city_window)
            for name in measures
        }
        | {
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("day").over(city_window), 1), "day"
            )
        }
    )

    def get_daily_delta(name: str) -> Column:
        return F.when(F.col("offer_date") == F.col("day"), F.col(name)).otherwise(0)

    # The cumulative sums are end-of-day inventory; add outflows back so listings count on their last day.
    listing_count, priced_count, price_total = (
        F.col(name) + get_daily_delta(f"{name}_out") for name in measures
    )
    return (
        inventory.withColumn("offer_date", F.explode(F.sequence("day", "quiet_until")))
        .where(listing_count > 0)
        .select(
            "city",
            "offer_date",
            listing_count.alias("on_offer"),
            get_daily_delta("listings_in").alias("entering"),
            get_daily_delta("listings_out").alias("leaving"),
            safe_divide(price_total, priced_count).alias("average_price"),
        )
    )


def _compute_daily_deltas(cards: DataFrame) -> DataFrame:
    """Compute each city's daily inflows and end-of-day outflows of listings, priced listings and price total."""
    observations = sightings(cards, *CARD_ORDER, "price", "location").withColumn(
        "day", derived_column("capture_date")
    )
    listing_days = latest_per_key(
        observations, ["listing_id", "day"], CARD_ORDER, ["price", "location"]
    )
    listing_days = listing_days.select(
        "listing_id", "day", derived_column("city"), derived_column("amount")
    )

    listing_window = Window.partitionBy("listing_id").orderBy("day")
    is_last_day = F.lead("day").over(listing_window).isNull()
    measures = {
        "listings": F.lit(1),
        "priced": F.col("amount").isNotNull().cast("int"),
        "total": F.zeroifnull("amount"),
    }
    listing_days = listing_days.withColumns(measures)
    deltas = {
        f"{name}_in": F.col(name) - F.lag(name, default=0).over(listing_window)
        for name in measures
    }
    deltas |= {
        f"{name}_out": F.when(is_last_day, F.col(name)).otherwise(0)
        for name in measures
    }
    last_city = F.last("city").over(
        listing_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        listing_days.withColumns(deltas | {"city": last_city})
        .dropna(subset="city")
        .groupBy("city", "day")
        .agg(*(F.sum(name).alias(name) for name in deltas))
    )


def count_weekly_listings(first_cards: DataFrame, is_new: Column) -> DataFrame:
    """Count the first cards matching ``is_new`` per city and ``week_start``, filling missing weeks with 0."""
    week = utc_week_start(F.col("captured_at")).alias("week_start")
    counts = materialize(
        first_cards.groupBy("city", week).agg(F.count_if(is_new).alias("new_listings"))
    )
    weeks = counts.agg(
        F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS"))
    ).scalar()
    cities = counts.select("city").distinct().withColumn("weeks", weeks)
    calendar = cities.select("city", F.explode("weeks").alias("week_start"))
    return calendar.join(counts, ["city", "week_start"], "left").fillna(0)


def weekly_new_listings(cards: DataFrame) -> DataFrame:
    """Return weekly counts of new listings, with the week-over-week change and a four-week moving average."""
    city_window = Window.partitionBy("city").orderBy("week_start")
    first_cards = earliest_cards(cards, "city", "captured_at").dropna()
    return count_weekly_listings(first_cards, is_new=F.lit(True)).withColumns(
        {
            "weekly_change": F.col("new_listings")
            - F.lag("new_listings").over(city_window),
            "moving_average": F.avg("new_listings").over(
                city_window.rowsBetween(1 - MOVING_AVERAGE_WEEKS, 0)
            ),
        }
    )


def time_on_market(cards: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves of days on market for each listing type.

    Recently seen listings may still be active, so they are right-censored: counted as at risk, but not as ended.
    """
    last_crawl_day = cards.agg(utc_date(F.max("captured_at"))).scalar()
    durations = (
        sightings(cards, *CARD_ORDER, "type_1")
        .groupBy("listing_id")
        .agg(
            utc_date(F.min("captured_at")).alias("first_day"),
            utc_date(F.max("captured_at")).alias("last_day"),
            F.max_by("type_1", F.struct(*CARD_ORDER)).alias("type_1"),
        )
        .select(
            derived_column("base_type"),
            F.datediff("last_day", "first_day").alias("days_listed"),
            (F.datediff(last_crawl_day, "last_day") > ENDED_AFTER_DAYS).alias(
                "has_ended"
            ),
        )
    )
    ascending_window = Window.partitionBy("base_type").orderBy("days_listed")
    descending_window = Window.partitionBy("base_type").orderBy(F.desc("days_listed"))
    step_survival = 1 - F.col("ended") / F.col("at_risk")
    # Compute the cumulative product in log space. Only a type's final factor can be 0, where the log is undefined.
    survival = F.when(
        step_survival > 0, F.exp(F.sum(F.log(step_survival)).over(ascending_window))
    ).otherwise(0.0)
    return (
        durations.dropna(subset="base_type")
        .groupBy("base_type", "days_listed")
        .agg(F.count("*").alias("listings"), F.count_if("has_ended").alias("ended"))
        .withColumn("at_risk", F.sum("listings").over(descending_window))
        .where(F.col("ended") > 0)
        .select(
            "base_type", "days_listed", "at_risk", "ended", survival.alias("survival")
        )
    )
