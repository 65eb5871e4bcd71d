"""Jobs that update a stored table incrementally. Rerun a job with the same ``output_dir`` to resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.incremental.current_listings import CurrentListingsTable
from lotline.incremental.page_load import PageListingsTable
from lotline.incremental.version_history import VersionHistory
from lotline.operators.layout import SITE_NAME
from lotline.session import resolve_output_dir
from lotline.sources.batch_tables import DEFAULT_BATCH_COUNT, split_by_time
from lotline.sources.tables import read_captures, read_cards


def current_listings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert cards in monthly batches into a table with one current row per listing."""
    table = CurrentListingsTable(
        spark, resolve_output_dir(spark, output_dir, "current")
    )
    table.merge_months(read_cards(spark, data_dir))
    return table.read()


def listing_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each listing's title, price and broker, merging cards in arrival order."""
    history = VersionHistory(spark, resolve_output_dir(spark, output_dir, "versions"))
    for cards in split_by_time(read_cards(spark, data_dir), "received_at", batches):
        history.merge(cards)
    return history.read()


def resumable_page_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    site_name: str = SITE_NAME,
) -> DataFrame:
    """Load captured pages into a listings table in batches, replacing recaptured pages."""
    table = PageListingsTable(
        spark, resolve_output_dir(spark, output_dir, "page-load"), site_name
    )
    for captures in split_by_time(
        read_captures(spark, data_dir), "captured_at", batches
    ):
        table.load(captures)
    return table.page_report()
