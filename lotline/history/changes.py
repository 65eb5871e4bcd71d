"""Change detection between consecutive sightings of a listing or consecutive crawls of a search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import safe_divide
from lotline.functions.times import seconds_between
from lotline.operators.ordering import OrderedGroups, previous
from lotline.operators.sightings import derived_column, find_hot_listings, sightings
from lotline.operators.skew import join_large, join_lookup, latest_per_key
from lotline.schemas import CARD_ORDER, CRAWL_ORDER
from lotline.session import materialize, materialize_as_table


def price_changes(cards: DataFrame) -> DataFrame:
    """Return one row per listing price change, with the number of days the previous price was in effect."""
    amount = F.col("amount")
    old_amount = F.col("old_amount")
    price_period_starts = (
        OrderedGroups.of(
            sightings(cards, *CARD_ORDER, "amount").dropna(),
            find_hot_listings(cards),
            CARD_ORDER,
        )
        .with_running(old_amount=previous(amount))
        .where(~amount.eqNullSafe(old_amount))
        .with_running(held_since=previous(derived_column("capture_date")))
        .rows()
    )
    return price_period_starts.where(old_amount.isNotNull()).select(
        "card_id",
        "listing_id",
        F.col("captured_at").alias("changed_at"),
        old_amount,
        amount.alias("new_amount"),
        safe_divide(amount, old_amount).alias("price_ratio"),
        F.datediff(derived_column("capture_date"), "held_since").alias("days_held"),
    )


def broker_handovers(cards: DataFrame) -> DataFrame:
    """Count listing handovers for each pair of firms, and how many coincided with a price cut."""
    firm_sightings = sightings(cards, *CARD_ORDER, "firm", "amount").dropna(
        subset="firm"
    )
    return (
        OrderedGroups.of(firm_sightings, find_hot_listings(cards), CARD_ORDER)
        .with_running(before=previous(F.struct("firm", "amount")))
        .rows()
        .where(F.col("before.firm") != F.col("firm"))
        .groupBy(
            F.col("before.firm").alias("from_firm"), F.col("firm").alias("to_firm")
        )
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("listing_id").alias("listings"),
            F.count_if(F.col("amount") < F.col("before.amount")).alias(
                "with_price_cut"
            ),
        )
    )


def republished_listings(cards: DataFrame) -> DataFrame:
    """Return listings with multiple publication timestamps, with their renewal count and shortest interval."""
    published_at = F.col("published_at")
    return (
        OrderedGroups.of(
            sightings(cards, "published_at").dropna(),
            find_hot_listings(cards),
            ["published_at"],
        )
        .with_running(before=previous(published_at))
        .rows()
        .dropna(subset="before")
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("renewals"),
            F.min("before").alias("first_published"),
            F.max(published_at).alias("last_published"),
            F.min(seconds_between(F.col("before"), published_at)).alias(
                "shortest_gap_seconds"
            ),
        )
    )


def crawl_to_crawl_changes(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Count listings added, dropped, kept and repriced between consecutive crawls of each search.

    Only kept listings require a join; added and dropped counts are derived from each crawl's listing count.
    """
    crawl_sightings = sightings(cards, "crawl_id", *CARD_ORDER, "price")
    crawl_listings = latest_per_key(
        crawl_sightings, ["crawl_id", "listing_id"], CARD_ORDER, ["price"]
    )
    crawl_listings = materialize(
        crawl_listings.select("crawl_id", "listing_id", derived_column("amount"))
    )
    crawl_pairs = materialize_as_table(_pair_consecutive_crawls(crawl_listings, crawls))

    previous_listings = crawl_listings.toDF(
        "previous_crawl_id", "listing_id", "previous_amount"
    )
    current_listings = join_lookup(
        crawl_listings,
        crawl_pairs.select("crawl_id", "previous_crawl_id"),
        ["crawl_id"],
    )
    overlap_counts = (
        join_large(
            current_listings, previous_listings, ["previous_crawl_id", "listing_id"]
        )
        .groupBy("crawl_id")
        .agg(
            F.count("*").alias("kept"),
            F.count_if(F.col("amount") != F.col("previous_amount")).alias("repriced"),
        )
    )
    return (
        crawl_pairs.join(overlap_counts, "crawl_id", "left")
        .fillna(0, subset=["kept", "repriced"])
        .withColumns(
            {
                "added": F.col("size") - F.col("kept"),
                "dropped": F.col("previous_size") - F.col("kept"),
            }
        )
        .select(
            "crawl_id",
            "search_id",
            "previous_crawl_id",
            "added",
            "dropped",
            "kept",
            "repriced",
        )
    )


def _pair_consecutive_crawls(crawl_listings: DataFrame, crawls: DataFrame) -> DataFrame:
    listing_counts = crawl_listings.groupBy("crawl_id").agg(F.count("*").alias("size"))
    crawl_summary = F.struct(
        F.col("crawl_id").alias("previous_crawl_id"),
        F.col("size").alias("previous_size"),
    )
    return (
        OrderedGroups.of(
            listing_counts.join(crawls.select("search_id", *CRAWL_ORDER), "crawl_id"),
            ["search_id"],
            CRAWL_ORDER,
        )
        .with_running(before=previous(crawl_summary))
        .rows()
        .dropna(subset="before")
        .select("crawl_id", "search_id", "size", "before.*")
    )
