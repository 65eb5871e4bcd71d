"""Point-in-time comparisons of cards with probes (HTTP requests for a listing's detail page)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.http import (
    CONCLUSIVE_STATUSES,
    GONE_STATUSES,
    OK,
    header_value,
    parse_last_modified,
    parse_http_date,
)
from lotline.functions.times import seconds_between
from lotline.incremental.version_history import TRACKED_COLUMNS
from lotline.operators.ordering import OrderedGroups, previous
from lotline.operators.sightings import find_hot_listings, sightings, with_listing_id
from lotline.operators.skew import join_lookup, latest_per_key
from lotline.schemas import CARD_ORDER, PROBE_ORDER
from lotline.session import materialize_as_table


def card_freshness(cards: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of join each card to its listing's latest successful probe and compute the page age at capture time.

    Cards and probes are unioned into one timeline per listing, so each card matches at most one probe.
    """
    card_events = (
        sightings(cards, *CARD_ORDER)
        .toDF("listing_id", "moment", "id")
        .withColumn("is_card", F.lit(True))
    )
    probe_events = with_listing_id(probes.where(F.col("status") == OK)).select(
        "listing_id",
        F.col("requested_at").alias("moment"),
        F.col("probe_id").alias("id"),
        F.lit(False).alias("is_card"),
        F.struct(
            "probe_id", parse_last_modified(F.col("headers")).alias("last_modified")
        ).alias("probe"),
    )
    timeline = card_events.unionByName(probe_events, allowMissingColumns=True)
    age_seconds = seconds_between(F.col("known.last_modified"), F.col("moment"))
    return (
        OrderedGroups.of(
            timeline, find_hot_listings(cards, probes), ["moment", "is_card", "id"]
        )
        .with_running(known=previous(F.col("probe")))
        .rows()
        .where("is_card")
        .select(
            F.col("id").alias("card_id"),
            "listing_id",
            "known.*",
            age_seconds.alias("age_seconds"),
        )
    )


def detail_fetch_queue(cards: DataFrame, probes: DataFrame) -> DataFrame:
    """Return listings that were never checked, or whose title, price or broker changed after their last check.

    A check is a probe with a conclusive status. ``due_since`` is the time of the earliest unchecked change. Each
    listing's latest check sorts first in its timeline, so one ordered pass detects changes and compares them with it.
    """
    conclusive_probes = with_listing_id(
        probes.where(F.col("status").isin(*CONCLUSIVE_STATUSES))
    )
    conclusive_probes = conclusive_probes.withColumn(
        "modified", header_value(F.col("headers"), "Last-Modified")
    )
    last_modified = F.when(
        F.col("status") == OK, parse_http_date(F.col("modified"))
    ).alias("last_modified")
    latest_checks = latest_per_key(
        conclusive_probes,
        ["listing_id"],
        PROBE_ORDER,
        ["requested_at", "status", "modified"],
    ).select(
        "listing_id",
        F.struct(F.col("requested_at").alias("checked_at"), last_modified).alias(
            "check"
        ),
    )
    timeline = sightings(cards, *CARD_ORDER, *TRACKED_COLUMNS, "link").unionByName(
        latest_checks, allowMissingColumns=True
    )
    tracked_values = F.when(F.col("check").isNull(), F.struct(*TRACKED_COLUMNS))
    checked_at = F.col("known.checked_at")
    is_pending = ~tracked_values.eqNullSafe(F.col("before")) & (
        checked_at.isNull() | (F.col("captured_at") > checked_at)
    )
    return (
        OrderedGroups.of(timeline, find_hot_listings(cards), CARD_ORDER)
        .with_running(before=previous(tracked_values), known=previous(F.col("check")))
        .rows()
        .where(F.col("check").isNull())
        .groupBy("listing_id", "known")
        .agg(
            F.max_by("link", F.struct(*CARD_ORDER)).alias("link"),
            F.min(F.when(is_pending, F.col("captured_at"))).alias("due_since"),
        )
        .dropna(subset="due_since")
        .withColumn(
            "reason", F.when(checked_at.isNull(), "unchecked").otherwise("changed")
        )
        .select("listing_id", "link", "reason", "due_since", "known.*")
    )


def find_dead_listings(probes: DataFrame) -> DataFrame:
    """Return listings whose latest check was a 404 or 410, with the start of that streak as ``dead_since``."""
    conclusive_probes = with_listing_id(
        probes.where(F.col("status").isin(*CONCLUSIVE_STATUSES))
    )
    sort_key = F.struct(*PROBE_ORDER)
    is_gone = F.col("status").isin(*GONE_STATUSES)
    last_alive_df = (
        conclusive_probes.where(~is_gone)
        .groupBy("listing_id")
        .agg(F.max(sort_key).alias("last_alive"))
    )
    return (
        join_lookup(
            conclusive_probes.where(is_gone), last_alive_df, ["listing_id"], "left"
        )
        .where(F.col("last_alive").isNull() | (sort_key > F.col("last_alive")))
        .groupBy("listing_id")
        .agg(F.min("requested_at").alias("dead_since"))
    )


def dead_links_still_shown(cards: DataFrame, probes: DataFrame) -> DataFrame:
    """Return dead listings seen in search results after ``dead_since``, with the card count and last capture time."""
    return (
        find_hot_listings(cards)
        .join(
            sightings(cards, *CARD_ORDER),
            materialize_as_table(find_dead_listings(probes)),
        )
        .where(F.col("captured_at") > F.col("dead_since"))
        .groupBy("listing_id", "dead_since")
        .agg(
            F.count_distinct("card_id").alias("cards_after"),
            F.max("captured_at").alias("last_shown"),
        )
    )
