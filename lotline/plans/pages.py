"""Jobs that extract cards, fields, navigation and modification times from individual pages.

Redelivered rows are deduplicated after extraction rather than before, because the extracted rows are smaller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.http import (
    dom_last_modified,
    header_value,
    parse_last_modified,
    parse_http_date,
)
from lotline.functions.times import seconds_between
from lotline.operators import extract
from lotline.operators.layout import Field
from lotline.schemas import CAPTURED_PAGE_COLUMNS
from lotline.sources.layout_files import read_layout
from lotline.sources.tables import read_captures, read_probes, read_table, spread

ARTICLE_FIELDS = {
    "title": Field("html/head/title"),
    "heading": Field("html/body/article/h1"),
    "lang": Field("html", "lang"),
    "second_link": Field("html/body/nav/ul/li[2]/a", "href"),
}


def explode_cards(
    spark: SparkSession, data_dir: str, layout_file: str | None = None
) -> DataFrame:
    """Explode each captured result page into one row per card, including incomplete cards."""
    layout = read_layout(spark, layout_file)
    return extract.explode_cards(
        read_captures(spark, data_dir).select(*CAPTURED_PAGE_COLUMNS), layout
    ).distinct()


def extract_page_fields(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Field] = ARTICLE_FIELDS
) -> DataFrame:
    """Extract text, attributes and absolute links at the given paths from the ``pages`` table."""
    return extract.extract_fields(
        spread(read_table(spark, data_dir, "pages")), fields
    ).select("page_id", *fields)


def page_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's next-page link and sort order, to show where crawls end and which pages were missorted."""
    captures = read_captures(spark, data_dir).select(*CAPTURED_PAGE_COLUMNS)
    return (
        extract.read_result_pages(captures, "next_url", "sort_label")
        .drop("url")
        .distinct()
    )


def page_last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the modification times reported by the browser and the server for each result page."""
    timestamps = read_table(spark, data_dir, "result_pages").select(
        "capture_id",
        dom_last_modified(F.col("dom_modified")).alias("dom_time"),
        parse_last_modified(F.col("headers")).alias("header_time"),
    )
    return timestamps.distinct().withColumn(
        "difference_seconds", seconds_between(F.col("header_time"), F.col("dom_time"))
    )


def detail_last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Last-Modified header of each ad's detail page, and compute the page's age at request time."""
    header = header_value(F.col("headers"), "Last-Modified").alias("header_value")
    return (
        read_probes(spark, data_dir)
        .select("probe_id", "link", "requested_at", header)
        .distinct()
        .withColumn("last_modified", parse_http_date(F.col("header_value")))
        .withColumn(
            "age_seconds",
            seconds_between(F.col("last_modified"), F.col("requested_at")),
        )
        .drop("requested_at")
    )
