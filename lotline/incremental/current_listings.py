"""Incrementally upserted table with one current row per listing."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.times import utc_month_start
from lotline.operators.sightings import derived_column, sightings
from lotline.operators.skew import join_large
from lotline.schemas import CARD_ORDER
from lotline.session import materialize_as_table
from lotline.sources.batch_tables import KeyedTable

_SCHEMA = """
    listing_id bigint, card_id bigint, title string, city string, amount decimal(18,2),
    first_seen timestamp, last_seen timestamp, sightings_by_batch map<string, bigint>"""
_LATEST_CARD_COLUMNS = ("card_id", "title", "city", "amount", "last_seen")


class CurrentListingsTable:
    """Stores each listing's latest complete card, first and last seen times, and sighting count.

    Sightings are counted per batch name, and re-merging a batch overwrites its counts. All other columns
    come from a min or max, so merges are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark,
            f"{base_dir}/current_listings",
            _SCHEMA,
            ["listing_id"],
            by_range=True,
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        total = F.aggregate(
            F.map_values("sightings_by_batch"),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return (
            self.table.read().withColumn("sightings", total).drop("sightings_by_batch")
        )

    def merge_months(self, cards: DataFrame) -> None:
        """Merge one batch per ``received_at`` month, skipping months already merged with the same row count."""
        merged_labels = set(self.table.log.batches().values())
        for month, row_count in sorted(
            cards.groupBy(utc_month_start(F.col("received_at"))).count().collect()
        ):
            batch_name = f"{month:%Y-%m}"
            label = f"{batch_name}_{row_count}_rows"
            if label not in merged_labels:
                self.merge(cards.where(_is_received_in_month(month)), batch_name, label)

    def merge(self, cards: DataFrame, batch_name: str, label: str = "") -> None:
        """Upsert the batch's listings. All duplicates of a card must be in the same batch."""
        updates = _summarize_batch(cards, batch_name)
        batch_id = self.table.log.next_batch()
        if batch_id:
            updates = materialize_as_table(updates)
            updates = _merge_with_stored(
                updates, self.table.read(among=updates.select("listing_id")), batch_name
            )
        self.table.merge(updates, batch_id, label)


def _is_received_in_month(month: date) -> Column:
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (F.col("received_at") >= start) & (F.col("received_at") < end)


def _summarize_batch(cards: DataFrame, batch_name: str) -> DataFrame:
    unique_sightings = sightings(
        cards, *CARD_ORDER, "title", "location", "price"
    ).distinct()
    listings = unique_sightings.groupBy("listing_id").agg(
        F.max_by(
            F.struct("card_id", "title", "location", "price"), F.struct(*CARD_ORDER)
        ).alias("card"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.create_map(F.lit(batch_name), F.count("*")).alias("sightings_by_batch"),
    )
    return (
        listings.select("*", "card.*")
        .select("*", derived_column("city"), derived_column("amount"))
        .drop("card", "location", "price")
    )


def _merge_with_stored(
    updates: DataFrame, stored: DataFrame, batch_name: str
) -> DataFrame:
    old = F.col("old")
    old_is_newer = F.struct("old.last_seen", "old.card_id") > F.struct(
        "last_seen", "card_id"
    )
    other_batches = F.map_filter(
        old["sightings_by_batch"], lambda name, count: name != batch_name
    )
    merged_columns = {
        column: F.when(old_is_newer, old[column]).otherwise(F.col(column))
        for column in _LATEST_CARD_COLUMNS
    }
    merged_columns["first_seen"] = F.least(old["first_seen"], "first_seen")
    merged_columns["sightings_by_batch"] = F.coalesce(
        F.map_concat(other_batches, "sightings_by_batch"), "sightings_by_batch"
    )
    existing = stored.select("listing_id", F.struct("*").alias("old"))
    return join_large(updates, existing, ["listing_id"], "left").withColumns(
        merged_columns
    )
