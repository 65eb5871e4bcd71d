"""Jobs that build the city report from cards, saved CSV files or captured pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators import summary
from lotline.operators.crawls import DEFAULT_PAGE_LIMIT
from lotline.operators.layout import SITE_LAYOUT, SITE_NAME, PageLayout
from lotline.operators.ranges import build_range_filter
from lotline.operators.sightings import select_city_and_price
from lotline.operators.skew import join_lookup, latest_per_key, build_bloom_filter
from lotline.plans.scrape import scrape_listings
from lotline.schemas import (
    CRAWL_ORDER,
    LISTING_COLUMNS,
    POSITION_COLUMNS,
    REPORT_COLUMNS,
)
from lotline.session import materialize, materialize_as_table, resolve_output_dir
from lotline.sources.csv_exports import (
    CLEANED,
    filter_well_formed_records,
    misfit_records,
    split_exports,
)
from lotline.sources.csv_folders import read_saved_listings, write_csv
from lotline.sources.csv_records import read_csv_files
from lotline.sources.layout_files import read_layout
from lotline.sources.tables import (
    read_captures,
    read_cards,
    read_crawls,
    read_exports,
    read_table,
    save_table,
)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and mean price per city directly from cards, numbered in city order."""
    return summary.number_cities(
        summary.city_summary(select_city_and_price(read_cards(spark, data_dir)))
    )


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the listing count chart, sorted by city."""
    return summary.sort_by_city(
        summary.listings_per_city(select_city_and_price(read_cards(spark, data_dir)))
    )


def average_price_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the mean price chart, sorted by city."""
    return summary.sort_by_city(
        summary.average_price_per_city(
            select_city_and_price(read_cards(spark, data_dir))
        )
    )


def csv_folder_city_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report count and mean price per city from a CSV file or folder of cleaned listings.

    Columns are resolved from each file's header, and records with the wrong field count go to ``quarantine``. Files
    missing Price or City are listed in ``refused_files``, and non-numeric prices are treated as null. In strict mode,
    a missing column or a non-numeric price fails the job.
    """
    folder = resolve_output_dir(spark, output_dir, "dashboard")
    parsed = read_csv_files(spark, data_dir, REPORT_COLUMNS)
    files, records = parsed.refuse_problems() if strict else parsed
    malformed_file = F.when(F.col("misfit").isNotNull(), F.col("file"))
    totals = materialize(
        summary.city_totals(
            records.withColumn("file", malformed_file), ["file", "misfit"], strict
        )
    )
    malformed = (
        totals.dropna(subset="misfit")
        .select("file", "misfit", "listings")
        .toDF("file", "record", "copies")
    )
    save_table(malformed, f"{folder}/quarantine")
    save_table(files.dropna(subset="problem"), f"{folder}/refused_files")
    return summary.sort_by_city(
        summary.summarize_city_totals(totals.where(F.col("misfit").isNull()))
    )


def city_dashboard_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the prices in CSV exports of cleaned listings, and report count and mean price per city.

    Writes ``city_summary``, ``refused_files`` (files with a non-numeric price) and ``quarantine``.
    """
    return report_exports(
        read_exports(spark, data_dir),
        resolve_output_dir(spark, output_dir, "dashboard"),
    )


def report_exports(exports: DataFrame, folder: str) -> DataFrame:
    """Write and return the ``city_summary`` of the cleaned files in ``exports``, sorted by city.

    A file with any non-numeric price is rejected entirely and listed in ``refused_files``. Records with the
    wrong field count go to ``quarantine`` and do not affect the rest of their file.
    """
    records = split_exports(exports, CLEANED)
    records = records.withColumn(
        "record_no", F.when(F.col("misfit").isNotNull(), F.col("record_no"))
    )
    # Each file is a single input row, so a window partition is no larger than what one task has already parsed.
    is_rejected = (
        F.max("invalid_prices").over(
            Window.partitionBy("export_id", F.col("misfit").isNull())
        )
        > 0
    )
    totals = summary.city_totals(records, ["export_id", "record_no", "misfit"])
    totals = materialize(totals.withColumn("is_refused", is_rejected))
    save_table(misfit_records(totals), f"{folder}/quarantine")

    rejected = (
        filter_well_formed_records(totals).where("is_refused").groupBy("export_id")
    )
    reasons = rejected.agg(
        F.sum("invalid_prices").alias("invalid_prices"),
        F.min("example").alias("example"),
    )
    save_table(reasons, f"{folder}/refused_files")
    report = summary.summarize_city_totals(
        filter_well_formed_records(totals).where(~F.col("is_refused"))
    )
    return summary.sort_by_city(
        save_table(summary.sort_by_city(report), f"{folder}/city_summary")
    )


def pages_to_city_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    site_name: str = SITE_NAME,
    report_only: bool = False,
    layout_file: str | None = None,
) -> DataFrame:
    """Save each search's latest listings as CSV, and report count and mean price per search and city.

    Writes ``searches_csv``, partitioned by search, then ``search_summary`` and ``invalid_prices``.
    ``report_only`` resumes an interrupted run from the CSV in ``output_dir`` without reading any pages.
    """
    if report_only and output_dir is None:
        raise ValueError("report_only needs the output_dir of an earlier run.")
    folder = resolve_output_dir(spark, output_dir, "dashboard")
    if not report_only:
        layout = read_layout(spark, layout_file)
        captures = read_captures(spark, data_dir)
        crawl_ids = (
            read_table(spark, data_dir, "result_pages").select("crawl_id").distinct()
        )
        captured_crawls = (
            read_crawls(spark, data_dir)
            .select("search_id", *CRAWL_ORDER)
            .join(crawl_ids, "crawl_id")
        )
        listings = latest_search_listings(
            captured_crawls,
            lambda crawls: scrape_crawls(
                captures, crawls, max_pages, site_name, layout
            ),
        )
        # Each search keeps only the first pages of one crawl, so its listings fit in one small file.
        ordered = listings.repartition("search_id").sortWithinPartitions(
            "search_id", *POSITION_COLUMNS
        )
        write_csv(
            ordered.select(*LISTING_COLUMNS, "crawl_id", "search_id"),
            f"{folder}/searches_csv",
            ["search_id"],
        )
    return report_saved_searches(spark, folder)


def scrape_crawls(
    captures: DataFrame,
    crawls: DataFrame,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    site_name: str = SITE_NAME,
    layout: PageLayout = SITE_LAYOUT,
) -> DataFrame:
    """Scrape the listings of the given ``crawls`` and join the crawl columns to them.

    A range filter on ``crawl_id`` prunes archive files. A bounded-size Bloom filter drops pages of other crawls
    during the scan, and the exact join runs after extraction, so HTML is never shuffled.
    """
    pages = captures.where(
        build_range_filter(crawls, "crawl_id")
        & build_bloom_filter(crawls.select("crawl_id"))
    )
    return scrape_listings(pages, max_pages, site_name, layout).join(crawls, "crawl_id")


def latest_search_listings(
    crawls: DataFrame, scrape_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the listings from each search's latest non-empty crawl in ``crawls``.

    Parsing dominates the cost and most crawls are superseded, so each search's latest crawl is parsed first.
    Earlier crawls are parsed only as a fallback for searches whose latest crawl has no listings.
    """
    latest_crawls = materialize_as_table(
        latest_per_key(crawls, ["search_id"], CRAWL_ORDER, CRAWL_ORDER)
    )
    listings = materialize(scrape_fn(latest_crawls))
    failed = latest_crawls.join(listings, "search_id", "left_anti").select(
        "search_id", F.col("crawl_id").alias("tried")
    )
    if failed.isEmpty():
        return listings

    earlier_crawls = join_lookup(crawls, failed, ["search_id"]).where(
        F.col("crawl_id") != F.col("tried")
    )
    earlier_listings = materialize(
        scrape_fn(materialize_as_table(earlier_crawls.drop("tried")))
    )
    fallback_crawls = latest_per_key(
        earlier_listings, ["search_id"], CRAWL_ORDER, ["crawl_id"]
    )
    return listings.unionByName(
        earlier_listings.join(fallback_crawls, "crawl_id", "left_semi")
    )


def report_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ``searches_csv`` into ``search_summary``, and count non-numeric prices in ``invalid_prices``."""
    listings = read_saved_listings(
        spark, f"{folder}/searches_csv", ["crawl_id bigint", "search_id bigint"]
    )
    totals = materialize(summary.city_totals(listings, ["search_id", "crawl_id"]))
    invalid_counts = totals.groupBy("search_id").agg(
        F.sum("invalid_prices").alias("invalid_prices")
    )
    save_table(invalid_counts, f"{folder}/invalid_prices")
    report = summary.summarize_city_totals(totals, ["search_id", "crawl_id"])
    columns = ["search_id", "City", "crawl_id", "properties_sold", "average_price"]
    return save_table(report.select(columns), f"{folder}/search_summary")
