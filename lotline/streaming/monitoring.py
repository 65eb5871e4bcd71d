"""Streaming jobs that monitor the crawler for stalls and broken links.

Neither job may drop late data, so watermarks cannot be used to bound their state. Processed rows are
therefore stored in Parquet logs instead of the state store, and each batch reads only the time range
that it can affect.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.functions.http import GONE_STATUSES
from lotline.functions.times import SECONDS_PER_HOUR, epoch_period_index, add_seconds
from lotline.operators.sightings import sightings, with_listing_id
from lotline.operators.skew import HotKeys, join_salted
from lotline.schemas import CARD_ORDER, PROBE_ORDER
from lotline.sources.batch_tables import (
    BATCH_COLUMN,
    DELETED_COLUMN,
    BatchLog,
    KeyedTable,
)
from lotline.streaming.base import StreamJob, batch_sink, select_complete_cards

SESSION_GAP_SECONDS = 120
MATCH_WINDOW_SECONDS = SECONDS_PER_HOUR


class CrawlSessions(StreamJob):
    """Sessionizes each crawl by gaps in capture time. A late card can extend a session or merge two."""

    @cached_property
    def seen(self) -> BatchLog:
        schema = "card_id bigint, crawl_id bigint, page_no int, captured_at timestamp, received_at timestamp"
        return BatchLog(self.spark, f"{self.folder}/seen_cards", schema)

    @cached_property
    def sessions(self) -> KeyedTable:
        schema = """
            crawl_id bigint, session_start timestamp, session_end timestamp,
            cards bigint, first_page int, last_page int"""
        return KeyedTable(
            self.spark, f"{self.folder}/sessions", schema, ["crawl_id", "session_start"]
        )

    def needed(self, cards_df: DataFrame) -> DataFrame:
        return cards_df.select(
            "card_id", "crawl_id", "page_no", "captured_at", "received_at"
        )

    def sinks(self, cards_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"sessions": batch_sink(self.needed(cards_df), "append", self._merge)}

    def _merge(self, cards_df: DataFrame, batch_id: int) -> None:
        new_cards_df = self.seen.append_unseen(
            cards_df, batch_id, ["card_id"], "received_at"
        )
        # Cards in the same gap-sized time bucket always share a session. Pre-aggregating them limits a crawl
        # to one row per two minutes of run time, regardless of its card count.
        time_bucket = epoch_period_index(F.col("captured_at"), SESSION_GAP_SECONDS)
        partial_sessions_df = new_cards_df.groupBy(
            "crawl_id", time_bucket.alias("period")
        ).agg(
            F.min("captured_at").alias("session_start"),
            F.max("captured_at").alias("session_end"),
            F.count("*").alias("cards"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        stored_df = self.sessions.read(
            among=new_cards_df.select("crawl_id").distinct()
        ).withColumn("is_stored", F.lit(True))
        intervals_df = stored_df.unionByName(
            partial_sessions_df.drop("period"), allowMissingColumns=True
        )
        self.sessions.merge(_merge_sessions(intervals_df), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge stored and new intervals within the session gap, marking superseded stored sessions as deleted."""
    crawl_window = Window.partitionBy("crawl_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        crawl_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    new_session_start = F.when(
        max_previous_end.isNull()
        | (start > add_seconds(max_previous_end, SESSION_GAP_SECONDS)),
        start,
    )
    sessionized_df = intervals_df.withColumn("opening", new_session_start).withColumn(
        "opened_at", F.max("opening").over(crawl_window)
    )

    merged_df = sessionized_df.groupBy(
        "crawl_id", F.col("opened_at").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("cards").alias("cards"),
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.lit(False).alias(DELETED_COLUMN),
    )
    superseded_df = sessionized_df.where(
        F.col("is_stored") & (start > F.col("opened_at"))
    )
    return merged_df.unionByName(
        superseded_df.withColumn(DELETED_COLUMN, F.lit(True)).select(merged_df.columns)
    )


class ProbeMatches(StreamJob):
    """Joins each probe to its listing's cards from the preceding hour, regardless of arrival order."""

    inputs = ("listing_cards", "detail_probes")

    @cached_property
    def seen(self) -> BatchLog:
        schema = "is_card boolean, listing_id bigint, moment timestamp, id bigint, status int"
        return BatchLog(self.spark, f"{self.folder}/seen_events", schema)

    @cached_property
    def matches(self) -> BatchLog:
        schema = "card_id bigint, probe_id bigint, listing_id bigint, status int, is_broken boolean"
        return BatchLog(self.spark, f"{self.folder}/matches", schema)

    def needed(self, df: DataFrame) -> DataFrame:
        is_probe_table = "probe_id" in df.columns
        return (
            df.drop("headers")
            if is_probe_table
            else select_complete_cards(df, "link", "captured_at")
        )

    def sinks(
        self, cards_df: DataFrame, probes_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        card_events_df = sightings(cards_df, *CARD_ORDER).select(
            F.lit(True), "listing_id", *CARD_ORDER, F.lit(None)
        )
        probe_events_df = with_listing_id(probes_df).select(
            F.lit(False), "listing_id", *PROBE_ORDER, "status"
        )
        events_df = card_events_df.union(probe_events_df).toDF(
            "is_card", "listing_id", "moment", "id", "status"
        )
        return {"matches": batch_sink(events_df, "append", self._match)}

    def _match(self, events_df: DataFrame, batch_id: int) -> None:
        """Append each card-probe match in the batch where its second side arrives."""
        hour = epoch_period_index(F.col("moment"), MATCH_WINDOW_SECONDS)
        new_df = self.seen.append_unseen(
            events_df, batch_id, ["is_card", "id"], "moment"
        ).withColumn("hour", hour)
        candidates_df = self.seen.read_around(
            new_df, "moment", MATCH_WINDOW_SECONDS
        ).withColumn("hour", hour)
        hot_keys = HotKeys.find(candidates_df.where("is_card"), ["listing_id", "hour"])
        matches_df = _join_cards_to_probes(new_df, candidates_df, hot_keys).unionByName(
            _join_cards_to_probes(
                candidates_df.where(F.col(BATCH_COLUMN) < batch_id), new_df, hot_keys
            )
        )
        self.matches.append(matches_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop(BATCH_COLUMN)


def _join_cards_to_probes(
    left_events_df: DataFrame, right_events_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join the cards in ``left_events_df`` to the probes in ``right_events_df``.

    Including the hour in the join key spreads a sponsored listing across many tasks and limits each
    probe to two hours of cards. If a single hour is still skewed, its cards are salted.
    """
    hour = F.col("hour")
    cards_df = left_events_df.where("is_card").select(
        "listing_id",
        hour,
        F.col("id").alias("card_id"),
        F.col("moment").alias("captured_at"),
    )
    probes_df = right_events_df.where(~F.col("is_card")).withColumn(
        "hour", F.explode(F.array(hour - 1, hour))
    )
    is_broken = F.coalesce(F.col("status").isin(*GONE_STATUSES), F.lit(False))
    return (
        join_salted(cards_df, probes_df, hot_keys, F.col("card_id"))
        .where(
            F.col("moment").between(
                F.col("captured_at"),
                add_seconds(F.col("captured_at"), MATCH_WINDOW_SECONDS),
            )
        )
        .select(
            "card_id",
            F.col("id").alias("probe_id"),
            "listing_id",
            "status",
            is_broken.alias("is_broken"),
        )
    )
