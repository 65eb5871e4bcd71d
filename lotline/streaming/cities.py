"""Streaming jobs that incrementally update the city reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.functions.prices import safe_divide
from lotline.functions.times import SECONDS_PER_HOUR, add_seconds
from lotline.operators.listings import is_complete
from lotline.operators.sightings import select_city_and_price, complete_cards
from lotline.operators.summary import city_summary
from lotline.schemas import TABLE_SCHEMAS
from lotline.sources.batch_tables import BatchLog, SnapshotTable, KeyedTable
from lotline.streaming.base import (
    StreamJob,
    batch_sink,
    select_complete_cards,
    parquet_sink,
)

MAX_LATENESS_HOURS = 48


class CitySummary(StreamJob):
    """Publishes a full snapshot of the city report after each batch. The state is one count and one sum per city."""

    @cached_property
    def editions(self) -> SnapshotTable:
        schema = "City string, properties_sold bigint, average_price double"
        return SnapshotTable(self.spark, f"{self.folder}/city_summary", schema)

    def needed(self, cards: DataFrame) -> DataFrame:
        return select_complete_cards(cards, "location", "price")

    def sinks(self, cards: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "city_summary": batch_sink(
                city_summary(select_city_and_price(cards)),
                "complete",
                self.editions.publish,
            )
        }

    def result(self) -> DataFrame:
        return self.editions.current()


class DailyCityCounts(StreamJob):
    """Aggregates card count and mean price by capture date and city, routing very late cards to ``late_cards``.

    Lateness is evaluated per card, and cards are deduplicated against a log of those already counted. There is no
    watermark, so no card is dropped because of batch boundaries or file arrival order.
    """

    @cached_property
    def counted(self) -> BatchLog:
        schema = "card_id bigint, received_at timestamp, capture_date date, city string, amount decimal(18,2)"
        return BatchLog(self.spark, f"{self.folder}/counted_cards", schema)

    @cached_property
    def daily(self) -> KeyedTable:
        schema = """
            capture_date date, city string, cards bigint, average_price double,
            priced_cards bigint, total_amount decimal(38,2)"""
        return KeyedTable(
            self.spark, f"{self.folder}/daily_counts", schema, ["capture_date", "city"]
        )

    def needed(self, cards: DataFrame) -> DataFrame:
        unused_columns = ("title", "rooms", "type_1", "type_2", "link", "broker_alt")
        blanked_columns = {
            name: F.when(_is_too_late(), F.col(name)).otherwise("")
            for name in unused_columns
        }
        return cards.where(_is_too_late() | is_complete()).withColumns(blanked_columns)

    def sinks(self, cards: DataFrame) -> dict[str, DataStreamWriter]:
        columns = ("card_id", "received_at", "capture_date", "city", "amount")
        on_time_df = complete_cards(cards.where(~_is_too_late()), *columns).dropna(
            subset="city"
        )
        return {
            "daily_counts": batch_sink(on_time_df, "append", self._count),
            "late_cards": parquet_sink(
                cards.where(_is_too_late()), f"{self.folder}/late_cards"
            ),
        }

    def _count(self, cards: DataFrame, batch_id: int) -> None:
        new_cards = self.counted.append_unseen(
            cards, batch_id, ["card_id"], "received_at"
        )
        keys = self.daily.keys
        aggregations = {
            "cards": F.count("*"),
            "priced_cards": F.count("amount"),
            "total_amount": F.sum("amount"),
        }
        batch_totals = new_cards.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        stored_totals = self.daily.read(among=batch_totals.select(*keys)).drop(
            "average_price"
        )
        updated_totals = (
            batch_totals.unionByName(stored_totals)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )
        self.daily.merge(
            updated_totals.withColumn(
                "average_price",
                safe_divide(F.col("total_amount"), F.col("priced_cards")),
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.daily.read().drop("priced_cards", "total_amount")

    def late_cards(self) -> DataFrame:
        """Return the cards that arrived more than ``MAX_LATENESS_HOURS`` after capture."""
        return self.spark.read.schema(TABLE_SCHEMAS["listing_cards"]).parquet(
            f"{self.folder}/late_cards"
        )


def _is_too_late() -> Column:
    return F.col("received_at") > add_seconds(
        F.col("captured_at"), MAX_LATENESS_HOURS * SECONDS_PER_HOUR
    )
