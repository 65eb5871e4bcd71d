"""Listing-level streaming jobs: extraction, new listing detection and price drop tracking."""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotline.functions.prices import safe_divide
from lotline.operators.layout import SITE_NAME
from lotline.operators.listings import CARD_METRICS, card_counts, pages_to_listings
from lotline.operators.sightings import sightings
from lotline.schemas import (
    CAPTURED_PAGE_COLUMNS,
    CARD_ORDER,
    LISTING_SCHEMA,
    POSITION_SCHEMA,
)
from lotline.sources.batch_tables import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    BatchLog,
    KeyedTable,
)
from lotline.streaming.base import (
    StreamJob,
    batch_sink,
    select_complete_cards,
    parquet_sink,
    read_table_stream,
)

MAX_PRICE_TO_PEAK_RATIO = Decimal("0.95")
_OBSERVATION_NAME = "card_counts"


def stream_listings(
    spark: SparkSession,
    path: str,
    site_name: str = SITE_NAME,
    observation_name: str | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of cleaned listings from the result pages under ``path``, usable with any sink.

    If ``observation_name`` is set, each batch's progress reports page and skipped card counts under that name.
    """
    pages_df = read_table_stream(spark, path, "result_pages").select(
        *CAPTURED_PAGE_COLUMNS
    )
    return pages_to_listings(
        pages_df, site_name=site_name, observation=observation_name
    )


class PagesToListings(StreamJob):
    """Extracts, cleans and appends the listings of each incoming page. Stateless and shuffle-free.

    ``card_counts`` gets one row per batch from the query progress, within seconds of the batch completing. The row
    is lost if the process is killed in between.

    A backfill reads the pages in place. With ``copy`` it reads from a copy, so the source files may be rewritten.
    """

    inputs = ("result_pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site_name: str = SITE_NAME,
        copy: bool = False,
    ):
        super().__init__(spark, folder)
        self.site_name = site_name
        self.reads_in_place = not copy

    @cached_property
    def card_counts(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.folder}/card_counts",
            ", ".join(f"{name} bigint" for name in CARD_METRICS),
        )

    def needed(self, captures_df: DataFrame) -> DataFrame:
        return captures_df.select(*CAPTURED_PAGE_COLUMNS, "captured_at")

    def sinks(self, captures_df: DataFrame) -> dict[str, DataStreamWriter]:
        pages_df = captures_df.select(*CAPTURED_PAGE_COLUMNS)
        listings_df = pages_to_listings(
            pages_df, site_name=self.site_name, observation=_OBSERVATION_NAME
        )
        return {"listings": parquet_sink(listings_df, f"{self.folder}/listings")}

    def note_progress(self, query: StreamingQuery) -> None:
        next_batch_id = self.card_counts.next_batch()
        for progress in query.recentProgress:
            metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
            if progress.batchId >= next_batch_id and metrics and metrics["pages"]:
                self.card_counts.append(
                    card_counts(self.spark, metrics), progress.batchId
                )

    def result(self) -> DataFrame:
        schema = f"capture_id bigint, {POSITION_SCHEMA}, {LISTING_SCHEMA}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/listings")


class NewListings(StreamJob):
    """Emits each listing once, using its earliest-arriving complete card.

    The state is one card count per listing, and a listing is new if the batch contains all its cards so far.
    ``dropDuplicates`` would emit an arbitrary card and cause skew by sending all cards of a sponsored ad to one task.
    """

    needs_arrival_order = True

    @cached_property
    def announcements(self) -> BatchLog:
        schema = "listing_id bigint, card_id bigint, captured_at timestamp, title string, price string, location string"
        return BatchLog(self.spark, f"{self.folder}/announcements", schema)

    def needed(self, cards_df: DataFrame) -> DataFrame:
        return select_complete_cards(
            cards_df, "link", "captured_at", "title", "price", "location"
        )

    def sinks(self, cards_df: DataFrame) -> dict[str, DataStreamWriter]:
        fields = ("received_at", "card_id", "captured_at", "title", "price", "location")
        sightings_df = sightings(cards_df, *fields).select(
            "listing_id", F.struct(*fields).alias("card")
        )
        counts_df = sightings_df.groupBy("listing_id").agg(
            F.count("*").alias("cards_so_far")
        )
        combined_df = sightings_df.unionByName(counts_df, allowMissingColumns=True)
        return {"announcements": batch_sink(combined_df, "update", self._announce)}

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.count("card") == F.max("cards_so_far")
        listings_df = batch_df.groupBy("listing_id").agg(
            F.min("card").alias("card"), is_new.alias("is_new")
        )
        self.announcements.append(
            listings_df.where("is_new").select("listing_id", "card.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self.announcements.read().drop(BATCH_COLUMN)


class PriceDrops(StreamJob):
    """Maintains a watch list of listings currently priced at least five percent below their peak.

    The state is one small row per listing. It never expires, because a card of any age can raise the peak.
    """

    @cached_property
    def watch_list(self) -> KeyedTable:
        schema = """
            listing_id bigint, peak_amount decimal(18,2), current_amount decimal(18,2),
            last_seen timestamp, price_ratio double"""
        return KeyedTable(
            self.spark, f"{self.folder}/watch_list", schema, ["listing_id"]
        )

    def needed(self, cards_df: DataFrame) -> DataFrame:
        return select_complete_cards(cards_df, "link", "captured_at", "price")

    def sinks(self, cards_df: DataFrame) -> dict[str, DataStreamWriter]:
        peak = F.col("peak_amount")
        current = F.col("current_amount")
        threshold = peak * F.lit(MAX_PRICE_TO_PEAK_RATIO)
        changes_df = (
            sightings(cards_df, *CARD_ORDER, "amount")
            .where(F.col("amount") > 0)
            .groupBy("listing_id")
            .agg(
                F.max("amount").alias("peak_amount"),
                F.min("amount").alias("lowest_amount"),
                F.max_by("amount", F.struct(*CARD_ORDER)).alias("current_amount"),
                F.max("captured_at").alias("last_seen"),
            )
            # A listing that has always been above the threshold cannot be on the list, so it needs no tombstone.
            .where(F.col("lowest_amount") <= threshold)
            .withColumns(
                {
                    "price_ratio": safe_divide(current, peak),
                    DELETED_COLUMN: current > threshold,
                }
            )
        )
        return {"watch_list": batch_sink(changes_df, "update", self.watch_list.merge)}

    def result(self) -> DataFrame:
        return self.watch_list.read()
