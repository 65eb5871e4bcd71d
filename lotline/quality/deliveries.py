"""Audits of the data each crawl delivered and how much of it is usable."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import is_invalid_price
from lotline.operators.crawls import DEFAULT_PAGE_LIMIT, PAGE_KEYS, limit_pages
from lotline.operators.extract import read_result_pages
from lotline.operators.skew import join_lookup, latest_per_key
from lotline.schemas import CAPTURE_ORDER
from lotline.session import materialize
from lotline.sources.csv_exports import split_exports


def delivery_reconciliation(
    crawls: DataFrame, deliveries: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the crawl log with the ``deliveries`` tables, which are keyed by the log's delivery format.

    A crawl's ``status`` is ``unlogged``, ``silent`` (no rows delivered), ``wrong_form`` or ``ok``.
    """
    tagged_dfs = (
        df.select("crawl_id", F.lit(fmt).alias("form"))
        for fmt, df in deliveries.items()
    )
    per_format = reduce(DataFrame.union, tagged_dfs).groupBy("crawl_id", "form").count()
    delivered = per_format.groupBy("crawl_id").agg(
        F.array_join(F.sort_array(F.collect_list("form")), ",").alias("delivered_as"),
        F.sum("count").alias("delivered_rows"),
    )
    status = (
        F.when(F.col("delivers").isNull(), "unlogged")
        .when(F.col("delivered_as").isNull(), "silent")
        .when(F.col("delivered_as") != F.col("delivers"), "wrong_form")
        .otherwise("ok")
    )
    return (
        crawls.join(delivered, "crawl_id", "full")
        .fillna(0, "delivered_rows")
        .select(
            "crawl_id",
            "search_id",
            "delivers",
            "delivered_as",
            "delivered_rows",
            status.alias("status"),
        )
    )


def capture_usage(
    captures: DataFrame, max_pages: int = DEFAULT_PAGE_LIMIT
) -> DataFrame:
    """Label each capture as ``used`` by a scrape limited to ``max_pages``, or with the first reason it is skipped.

    The reasons are ``beyond_limit``, ``no_results`` (no sort menu, as on an error page), ``wrong_order``,
    ``superseded`` by a later capture, and ``after_last_page``.
    """
    is_within_limit = F.col("page_no").between(1, max_pages)
    eligible = captures.where(is_within_limit).select(
        *PAGE_KEYS, *CAPTURE_ORDER, "url", "html"
    )
    parsed = materialize(
        read_result_pages(eligible, "next_url", "sort_label").distinct()
    )
    latest = latest_per_key(
        parsed.where("is_newest_first"),
        PAGE_KEYS,
        CAPTURE_ORDER,
        ["capture_id", "next_url"],
    )
    usage = (
        F.when(F.col("sort_label").isNull(), "no_results")
        .when(~F.col("is_newest_first"), "wrong_order")
        .when(F.col("is_latest").isNull(), "superseded")
        .when(F.col("is_read").isNull(), "after_last_page")
        .otherwise("used")
    )
    within_limit = (
        parsed.join(
            latest.select("capture_id", F.lit(True).alias("is_latest")),
            "capture_id",
            "left",
        )
        .join(
            limit_pages(latest, max_pages).select(
                "capture_id", F.lit(True).alias("is_read")
            ),
            "capture_id",
            "left",
        )
        .select("capture_id", *PAGE_KEYS, usage.alias("usage"))
    )
    beyond_limit = captures.where(~is_within_limit).select(
        "capture_id", *PAGE_KEYS, F.lit("beyond_limit").alias("usage")
    )
    return within_limit.unionByName(beyond_limit.distinct())


def export_audit(exports: DataFrame) -> DataFrame:
    """Report each CSV export's layout and its counts of valid records, malformed records and invalid prices.

    ``copy_of`` is the lowest id among exports with identical records, or null if that is the export's own id.
    An export with no records has a null layout.
    """
    is_valid = F.col("misfit").isNull()
    counts = {
        "records": F.count_if(is_valid),
        "misfit_records": F.count_if(~is_valid),
        "invalid_prices": F.count_if(is_valid & is_invalid_price(F.col("Price"))),
    }
    per_export = materialize(
        split_exports(
            exports.select(
                "export_id", "content", F.sha2("content", 256).alias("checksum")
            )
        )
        .groupBy("export_id", "checksum", "layout")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    originals = per_export.groupBy("checksum").agg(F.min("export_id").alias("original"))
    return (
        exports.join(
            join_lookup(per_export, originals, ["checksum"]), "export_id", "left"
        )
        .fillna(0, list(counts))
        .select(
            "export_id",
            "crawl_id",
            "layout",
            *counts,
            F.nullif("original", "export_id").alias("copy_of"),
        )
    )
