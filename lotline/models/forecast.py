"""Weekly forecast of new listings per city.

The number of listings found depends on crawl volume, so the model is an exponentially weighted rate
per crawl, multiplied by the expected crawls per week. Counts can be overdispersed relative to a
Poisson distribution, so each city's prediction interval is estimated from its own residuals.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.times import utc_date, utc_week_start
from lotline.history.supply import count_weekly_listings
from lotline.operators.sightings import earliest_cards
from lotline.operators.skew import HotKeys, join_lookup
from lotline.session import materialize, materialize_as_table

HORIZON_WEEKS = 4
HALF_LIFE_WEEKS = 8
CONFIDENCE = 0.9
# The first crawls of a search pick up the backlog of existing listings, which does not reflect the arrival rate.
WARM_UP_WEEKS = 2

_WEEKLY_DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)
# Placeholder for the last day when there are no cards. The output is then empty, so the value is arbitrary.
_REFERENCE_DATE = date(1970, 1, 1)


def new_listing_forecast(
    cards: DataFrame,
    crawls: DataFrame,
    weeks: int = HORIZON_WEEKS,
    crawls_per_week: float | None = None,
) -> DataFrame:
    """Forecast ``expected`` new listings per city for the ``weeks`` after the last card, with a 90% interval.

    ``crawls_per_week`` is the planned number of card crawls and defaults to the recent crawl rate.
    If the history has no full week after a warm-up period, the forecast falls back to the initial crawls.
    It is then an overestimate, which is flagged in ``includes_backlog``.
    """
    history, last_week = _weekly_history(cards, crawls)
    return _forecast(history, last_week, weeks, crawls_per_week)


def forecast_backtest(
    cards: DataFrame, crawls: DataFrame, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Backtest the forecast on the last ``weeks`` of history and return metrics per forecast horizon.

    ``naive_error`` is the mean absolute error of repeating the last training week; ``coverage`` is the
    share of cities whose actual count fell within the prediction interval.
    """
    history, last_week = _weekly_history(cards, crawls)
    history = materialize(history)
    cutoff = last_week - timedelta(weeks=weeks)
    train_df = history.where(F.col("week_start") <= cutoff)
    actual = F.col("new_listings")
    naive_forecast = train_df.groupBy("city").agg(
        F.max_by(actual, "week_start").alias("naive")
    )
    return (
        _forecast(train_df, cutoff, weeks)
        .join(history, ["city", "week_start"])
        .join(naive_forecast, "city")
        .groupBy("weeks_ahead", "week_start")
        .agg(
            F.count("*").alias("cities"),
            F.avg(F.abs(F.col("expected") - actual)).alias("mean_error"),
            F.avg(F.abs(F.col("naive") - actual)).alias("naive_error"),
            F.avg(actual.between(F.col("low"), F.col("high")).cast("int")).alias(
                "coverage"
            ),
        )
    )


def _delivered_crawls(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return each crawl that has cards, with its week and ``is_warm``, true once its search is past warm-up.

    Crawls missing from the crawl log are treated as a single search.
    """
    spans = cards.groupBy("crawl_id").agg(
        F.min("captured_at").alias("began"), F.max("captured_at").alias("ended")
    )
    delivered = materialize(
        spans.join(crawls, "crawl_id", "left").withColumn(
            "search", F.struct("search_id")
        )
    )
    searches = delivered.groupBy("search").agg(
        utc_week_start(F.min("began")).alias("first_week")
    )
    return (
        join_lookup(delivered, searches, ["search"])
        .withColumn("week_start", utc_week_start(F.col("began")))
        .withColumn(
            "is_warm", F.datediff("week_start", "first_week") >= 7 * WARM_UP_WEEKS
        )
        .select("crawl_id", "week_start", "ended", "is_warm")
    )


def _weekly_history(cards: DataFrame, crawls: DataFrame) -> tuple[DataFrame, date]:
    """Return ``crawls``, ``counted_crawls`` and their new listings per city and week, plus the last week's Monday.

    Crawls in a warm-up period or an incomplete final week are not counted, unless no others exist.
    Weeks without a counted crawl are dropped.
    """
    delivered = materialize_as_table(_delivered_crawls(cards, crawls))
    week = F.col("week_start")
    is_warm = F.col("is_warm")
    last_day, first_warm_week = delivered.agg(
        utc_date(F.max("ended")), F.min(F.when(is_warm, week))
    ).first()
    last_day = last_day or _REFERENCE_DATE
    week_cutoff = last_day - timedelta(days=6)
    has_warm_week = first_warm_week is not None and first_warm_week <= week_cutoff
    delivered = delivered.withColumn(
        "is_counted", is_warm & (week <= week_cutoff) if has_warm_week else F.lit(True)
    )

    first_cards = earliest_cards(cards, "city", "captured_at", "crawl_id").dropna()
    first_cards = HotKeys.find(cards, ["crawl_id"]).join(
        first_cards, delivered.select("crawl_id", "is_counted")
    )
    volume = delivered.groupBy(week).agg(
        F.count("*").alias("crawls"), F.count_if("is_counted").alias("counted_crawls")
    )
    history = count_weekly_listings(first_cards, F.col("is_counted")).join(
        volume, "week_start"
    )
    history = history.where(F.col("counted_crawls") > 0).withColumn(
        "includes_backlog", F.lit(not has_warm_week)
    )
    return history, last_day - timedelta(days=last_day.weekday())


def _forecast(
    history: DataFrame,
    last_week: date,
    weeks: int,
    crawls_per_week: float | None = None,
) -> DataFrame:
    count = F.col("new_listings")
    weight = F.pow(_WEEKLY_DECAY, F.datediff(F.lit(last_week), "week_start") / 7)

    def ewma(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    planned_crawls = (
        ewma(F.col("crawls")) if crawls_per_week is None else F.lit(crawls_per_week)
    )
    exposure = F.col("counted_crawls")
    rate = ewma(count) / ewma(exposure)
    squared_residual = (
        ewma(count**2) - 2 * rate * ewma(count * exposure) + rate**2 * ewma(exposure**2)
    )
    city_stats = history.groupBy("city", "includes_backlog").agg(
        (rate * planned_crawls).alias("expected"),
        F.greatest(F.try_divide(squared_residual, ewma(count)), F.lit(1.0)).alias(
            "dispersion"
        ),
        F.try_divide(ewma(weight), F.sum(weight)).alias("rate_uncertainty"),
    )

    weeks_ahead = F.col("weeks_ahead")
    drift = (weeks_ahead - 1) * (1 - _WEEKLY_DECAY) ** 2
    dispersion = F.col("dispersion") * (1 + F.col("rate_uncertainty") + drift)
    z_score = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
    # The Cornish-Fisher term corrects the normal interval for the skewness of counts, which matters in small cities.
    center = F.col("expected") + (z_score**2 - 1) * (2 * dispersion - 1) / 6
    stddev = F.sqrt(dispersion * F.col("expected"))
    low = F.when(
        F.col("expected") > dispersion,
        F.greatest(center - z_score * stddev, F.lit(0.0)),
    ).otherwise(0.0)
    high = center + z_score * stddev
    return city_stats.withColumn(
        "weeks_ahead", F.explode(F.lit(list(range(1, weeks + 1))))
    ).select(
        "city",
        F.date_add(F.lit(last_week), 7 * weeks_ahead).alias("week_start"),
        "weeks_ahead",
        "expected",
        F.ceil(low).alias("low"),
        F.floor(high).alias("high"),
        "includes_backlog",
    )
