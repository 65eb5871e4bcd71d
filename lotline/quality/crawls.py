"""Crawl completeness checks and page depth coverage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.times import SECONDS_PER_HOUR, add_seconds
from lotline.operators.extract import next_page_link
from lotline.operators.graphs import traverse_from_start_nodes
from lotline.operators.ordering import OrderedGroups, total, sum_preceding
from lotline.operators.sightings import sightings
from lotline.operators.skew import HotKeys, join_lookup, latest_per_key
from lotline.schemas import CAPTURE_ORDER, POSITION_COLUMNS
from lotline.session import materialize

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def crawl_completeness(crawls: DataFrame, cards: DataFrame) -> DataFrame:
    """Report missing and recaptured pages, late and duplicate rows, and a status per crawl with or expecting cards."""
    is_late = F.col("received_at") > add_seconds(
        F.col("captured_at"), LATE_AFTER_SECONDS
    )
    per_card = cards.groupBy(
        "crawl_id", "page_no", "captured_at", "card_id", is_late.alias("is_late")
    ).count()
    per_page = per_card.groupBy("crawl_id", "page_no").agg(
        F.count("*").alias("cards"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if("is_late").alias("late_cards"),
        (F.min("captured_at") < F.max("captured_at")).alias("is_recaptured"),
    )
    counts = {
        "cards": F.sum("cards"),
        "repeated_rows": F.sum("repeated_rows"),
        "late_cards": F.sum("late_cards"),
        "pages": F.count("*"),
        "missing_pages": F.greatest(F.max("page_no"), F.lit(0))
        - F.count_if(F.col("page_no") >= 1),
        "recaptured_pages": F.count_if("is_recaptured"),
    }
    per_crawl = per_page.groupBy("crawl_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    status = (
        F.when(F.col("search_id").isNull(), "unlogged")
        .when(F.col("cards") == 0, "empty")
        .when(F.col("missing_pages") > 0, "gaps")
        .otherwise("ok")
    )
    return (
        per_crawl.join(crawls, "crawl_id", "full")
        .fillna(0, subset=list(counts))
        .where((F.col("cards") > 0) | (F.col("delivers") == "cards"))
        .select("crawl_id", "search_id", *counts, status.alias("status"))
    )


def repeats_within_crawl(cards: DataFrame) -> DataFrame:
    """Find listings seen at multiple positions in one crawl; ``slid`` flags those spanning two adjacent pages."""
    return (
        sightings(cards, *POSITION_COLUMNS)
        .distinct()
        .groupBy("crawl_id", "listing_id")
        .agg(
            F.count("*").alias("positions"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        .where(F.col("positions") > 1)
        .withColumn(
            "slid", F.col("last_page").cast("bigint") - F.col("first_page") == 1
        )
    )


def _listing_observations_by_search(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    observations = sightings(cards, "card_id", "crawl_id", "page_no")
    return HotKeys.find(cards, ["crawl_id"]).join(
        observations, crawls.select("crawl_id", "search_id")
    )


def search_overlap(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Count each search's cards, listings, and listings that appear in no other search."""
    observations = _listing_observations_by_search(cards, crawls)
    per_listing = materialize(
        observations.groupBy("search_id", "listing_id").agg(
            F.count_distinct("card_id").alias("cards")
        )
    )
    exclusive_counts = (
        per_listing.groupBy("listing_id")
        .agg(F.min("search_id").alias("search_id"), F.count("*").alias("searches"))
        .where(F.col("searches") == 1)
        .groupBy("search_id")
        .agg(F.count("*").alias("exclusive_listings"))
    )
    return (
        per_listing.groupBy("search_id")
        .agg(F.sum("cards").alias("cards"), F.count("*").alias("listings"))
        .join(exclusive_counts, "search_id", "left")
        .fillna(0)
        .withColumn("exclusive_share", F.col("exclusive_listings") / F.col("listings"))
    )


def coverage_by_page_limit(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Compute the cumulative share of listings (``coverage``) and cards (``effort``) by page number.

    Each listing is counted once per search, at the lowest page on which any crawl of that search saw it.
    """
    observations = _listing_observations_by_search(cards, crawls)
    card_counts = observations.groupBy("page_no").agg(
        F.count_distinct("card_id").alias("cards")
    )
    min_pages = observations.groupBy("search_id", "listing_id").agg(
        F.min("page_no").alias("page_no")
    )
    pages = card_counts.join(
        min_pages.groupBy("page_no").agg(F.count("*").alias("new_finds")),
        "page_no",
        "left",
    ).fillna(0)

    metrics = {"coverage": F.col("new_finds"), "effort": F.col("cards")}
    ordered = OrderedGroups.of(
        materialize(pages.withColumn("all_pages", F.lit(True))),
        ["all_pages"],
        ["page_no"],
    )
    running_totals = ordered.with_running(
        **{f"{name}_before": sum_preceding(count) for name, count in metrics.items()},
        **{f"{name}_total": total(count) for name, count in metrics.items()},
    )
    shares = {
        name: (F.col(f"{name}_before") + count) / F.col(f"{name}_total")
        for name, count in metrics.items()
    }
    return running_totals.rows().withColumns(shares).select(*pages.columns, *shares)


def follow_next_links(crawls: DataFrame, captures: DataFrame) -> DataFrame:
    """Follow pagination from the start URL of each crawl that delivers pages; report pages reached and end reason."""
    crawls = crawls.where(F.col("delivers") == "pages")
    pages = materialize(_build_page_graph(crawls, captures))
    last_page = F.max_by(F.struct("node", "has_next", "target"), "step")
    traversals = (
        pages.join(traverse_from_start_nodes(pages), "node", "left")
        .groupBy("crawl_id")
        .agg(
            F.count("*").alias("captured"),
            F.count("step").alias("reached"),
            last_page.alias("last"),
        )
    )
    end_reason = (
        F.when(F.col("start_url").isNull(), "no_start")
        .when(~F.col("last.has_next"), "last")
        .when(F.col("last.target").isNotNull(), "loop")
        .otherwise("missing")
    )
    return (
        crawls.join(traversals, "crawl_id", "left")
        .fillna(0, subset=["captured", "reached"])
        .select(
            "crawl_id",
            F.col("reached").cast("int").alias("pages_reached"),
            F.col("last.node").alias("last_capture_id"),
            end_reason.alias("end_reason"),
            (F.col("captured") - F.col("reached")).cast("int").alias("pages_unreached"),
        )
    )


def _build_page_graph(crawls: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the latest capture per crawl and URL as a ``node``, with its next page's capture as ``target``."""
    links = next_page_link(captures.select("crawl_id", *CAPTURE_ORDER, "url", "html"))
    pages = materialize(
        latest_per_key(
            links, ["crawl_id", "url"], CAPTURE_ORDER, ["capture_id", "next_url"]
        )
    )
    targets = pages.select(
        "crawl_id", F.col("url").alias("next_url"), F.col("capture_id").alias("target")
    )
    start_urls = crawls.select(
        "crawl_id", F.col("start_url").alias("url"), F.lit(True).alias("is_start")
    )
    return (
        join_lookup(pages, targets, ["crawl_id", "next_url"], "left")
        .join(start_urls, ["crawl_id", "url"], "left")
        .withColumns(
            {"node": F.col("capture_id"), "has_next": F.col("next_url").isNotNull()}
        )
        .select("crawl_id", "node", "target", "is_start", "has_next")
    )
