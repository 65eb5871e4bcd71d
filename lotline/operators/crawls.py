"""Crawl pagination and ordering: page limits, card reading order and the most recent listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.extract import read_result_pages
from lotline.operators.layout import SITE_LAYOUT, PageLayout
from lotline.operators.ordering import OrderedGroups, sum_preceding
from lotline.operators.skew import latest_per_key
from lotline.schemas import CAPTURE_ORDER

DEFAULT_PAGE_LIMIT = 3
PAGE_KEYS = ("crawl_id", "page_no")


def limit_pages(pages: DataFrame, max_pages: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Keep pages 1 to ``max_pages`` of each crawl, dropping any after the first page with a null ``next_url``.

    ``pages`` has one row per crawl and page number, so each window partition has at most ``max_pages`` rows.
    A missing page does not end the crawl.
    """
    end_page = F.when(F.col("next_url").isNull(), F.col("page_no"))
    last_page = F.coalesce(
        F.min(end_page).over(Window.partitionBy("crawl_id").orderBy("page_no")),
        F.lit(max_pages),
    )
    in_range = pages.where(F.col("page_no").between(1, max_pages)).withColumn(
        "_last_page", last_page
    )
    return in_range.where(F.col("page_no") <= F.col("_last_page")).drop("_last_page")


def crawled_pages(
    captures: DataFrame,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    newest_first_only: bool = False,
    layout: PageLayout = SITE_LAYOUT,
) -> DataFrame:
    """Return up to ``max_pages`` pages per crawl, each with the ``cards`` of its latest capture.

    With ``newest_first_only``, captures in any other sort order are ignored. The page filter is
    pushed down to the scan, and captures are deduplicated after extraction so that no HTML is shuffled.
    A crawl's pages share a partition and are sorted, so output files preserve the reading order.
    """
    in_range = captures.where(F.col("page_no").between(1, max_pages)).select(
        *PAGE_KEYS, *CAPTURE_ORDER, "url", "html"
    )
    parsed = read_result_pages(
        in_range, "next_url", "sort_label", "cards", layout=layout
    )
    if newest_first_only:
        parsed = parsed.where("is_newest_first")
    latest = latest_per_key(
        parsed, PAGE_KEYS, CAPTURE_ORDER, ["capture_id", "next_url", "cards"]
    )
    return (
        limit_pages(latest, max_pages).sortWithinPartitions(*PAGE_KEYS)
        if max_pages > 1
        else latest
    )


def explode_page_cards(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per card, including its position."""
    return pages.select(*PAGE_KEYS, F.inline("cards"))


def crawl_order(df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``row_no`` to each crawl's distinct rows, ordered by page, slot, table and ``tie_breakers``."""
    groups = OrderedGroups.of(
        df, ["crawl_id"], ["page_no", "slot", "table_no", *tie_breakers]
    )
    return groups.with_running(row_no=sum_preceding(F.lit(1))).rows()


def latest_listings(
    listings: DataFrame, published_col: str, tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` most recently published listings with their ``position``. Null dates sort last."""
    sort_keys = [F.desc_nulls_last(published_col), *tie_breakers]
    latest = listings.orderBy(*sort_keys).limit(limit)
    # The unpartitioned window is safe because it runs after the limit.
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )
