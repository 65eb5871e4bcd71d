"""Incremental loading of captured pages into a table of cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.crawls import PAGE_KEYS
from lotline.operators.layout import SITE_NAME
from lotline.operators.listings import append_listings, pages_to_listings
from lotline.schemas import (
    CAPTURE_ORDER,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from lotline.sources.batch_tables import BatchLog

_CAPTURE_COLUMNS = (*PAGE_KEYS, *CAPTURE_ORDER)
_SCHEMA = (
    f"capture_id bigint, captured_at timestamp, {POSITION_SCHEMA}, {LISTING_SCHEMA}"
)


class PageListingsTable:
    """Stores the cleaned listings from the latest capture of each page in each crawl.

    Each batch writes its listings together with one marker row (null ``slot``) per capture. Both are
    committed atomically, so a capture is never partially loaded. A page's latest marker determines which
    rows are current: a newer capture supersedes all rows of an older one, even if it has no listings.
    """

    def __init__(self, spark: SparkSession, folder: str, site_name: str = SITE_NAME):
        self.log = BatchLog(spark, f"{folder}/page_listings", _SCHEMA)
        self.site_name = site_name

    def load(self, captures: DataFrame) -> None:
        """Extract and store the listings from captures that have not been loaded yet."""
        new_captures = self.log.unseen(captures, ["capture_id"], "captured_at")
        listings = pages_to_listings(
            new_captures.select(*_CAPTURE_COLUMNS, "url", "html"),
            site_name=self.site_name,
        )
        markers = new_captures.select(*_CAPTURE_COLUMNS)
        label = self.log.time_label(captures, "captured_at")
        self.log.append(
            append_listings(listings.distinct(), markers.distinct()),
            self.log.next_batch(),
            label,
        )

    def loaded_captures(self) -> DataFrame:
        """Return all loaded captures, including superseded ones."""
        return self.log.read().where(F.col("slot").isNull()).select(*_CAPTURE_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current listings with their capture ID and position."""
        listings = self.log.read().where(F.col("slot").isNotNull())
        return listings.join(self._pages(), "capture_id", "left_semi").select(
            "capture_id", *POSITION_COLUMNS, *LISTING_COLUMNS
        )

    def page_report(self) -> DataFrame:
        """Return each page's latest capture ID, capture count and current listing count."""
        counts = self.read().groupBy("capture_id").agg(F.count("*").alias("listings"))
        pages = self._pages().join(counts, "capture_id", "left").fillna(0, "listings")
        return pages.select(*PAGE_KEYS, "capture_id", "captures", "listings")

    def _pages(self) -> DataFrame:
        latest_id = F.max_by("capture_id", F.struct(*CAPTURE_ORDER))
        return (
            self.loaded_captures()
            .groupBy(*PAGE_KEYS)
            .agg(latest_id.alias("capture_id"), F.count("*").alias("captures"))
        )
