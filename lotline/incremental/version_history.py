"""SCD Type 2 history of each listing's title, price and broker, with a validity interval per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.ordering import (
    OrderedGroups,
    following,
    previous,
    total,
    sum_preceding,
)
from lotline.operators.sightings import sightings
from lotline.schemas import CARD_ORDER
from lotline.session import materialize_as_table
from lotline.sources.batch_tables import BATCH_COLUMN, BatchLog, KeyedTable

TRACKED_COLUMNS = ("title", "price", "broker_alt")

_SIGHTINGS_SCHEMA = """
    listing_id bigint, captured_at timestamp, card_id bigint, title string, price string, broker_alt string,
    received_at timestamp"""
_VERSIONS_SCHEMA = """
    listing_id bigint, version int, title string, price string, broker_alt string,
    valid_from timestamp, valid_to timestamp, sightings bigint"""


def versions_of(seen: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Collapse consecutive sightings with equal tracked values into one row per version.

    If ``among`` is given, only those listings are processed. A listing's first row may be a seed row that
    summarizes its stored history. It holds the ``version`` to resume from and the ``sightings`` count from
    that version onward, which already includes the subsequent rows flagged ``is_merged``.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    weight = F.coalesce("sightings", F.lit(1))
    with_counts = OrderedGroups.of(
        seen, ["listing_id"], CARD_ORDER, among
    ).with_running(
        before=previous(tracked_values),
        cards_before=sum_preceding(weight),
        cards=total(weight),
        merged=total(F.col("is_merged").cast("int")),
    )
    version_starts = with_counts.where(
        ~tracked_values.eqNullSafe(F.col("before"))
    ).with_running(
        versions_before=sum_preceding(F.coalesce("version", F.lit(1))),
        next=following(F.struct("captured_at", "cards_before")),
    )
    double_counted = F.when(F.col("version").isNotNull(), F.col("merged")).otherwise(0)
    return version_starts.rows().select(
        "listing_id",
        F.coalesce("version", F.col("versions_before") + 1)
        .cast("int")
        .alias("version"),
        *TRACKED_COLUMNS,
        F.col("captured_at").alias("valid_from"),
        F.col("next.captured_at").alias("valid_to"),
        (
            F.coalesce("next.cards_before", "cards")
            - F.col("cards_before")
            - double_counted
        ).alias("sightings"),
    )


class VersionHistory:
    """Stores the version history and the sightings log it is derived from.

    A late-arriving card can split a version, which can only be resolved from the individual sightings. Each
    batch therefore recomputes the affected listings from its earliest capture time, starting with the version
    valid at that time and replaying the sightings since. An in-order batch replays only its own sightings.
    Adding cards never reduces the number of versions, so rows are upserted but never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.sightings = BatchLog(spark, f"{folder}/sightings", _SIGHTINGS_SCHEMA)
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            _VERSIONS_SCHEMA,
            ["listing_id", "version"],
            by_range=True,
        )

    def read(self) -> DataFrame:
        """Return the history as of the last committed batch."""
        return self.versions.read()

    def merge(self, cards: DataFrame) -> None:
        """Merge a batch of cards, along with any that an interrupted run logged but did not merge."""
        incoming = sightings(cards, *CARD_ORDER, *TRACKED_COLUMNS, "received_at")
        new_sightings = self.sightings.unseen(incoming, ["card_id"], "received_at")
        if not new_sightings.isEmpty():
            label = self.sightings.time_label(cards, "captured_at", "received_at")
            self.sightings.append(new_sightings, self.sightings.next_batch(), label)
        first_unmerged = self.versions.log.next_batch()
        last_logged = self.sightings.next_batch() - 1
        if first_unmerged <= last_logged:
            self.versions.merge(self._changed_versions(first_unmerged), last_logged)

    def _changed_versions(self, first_unmerged: int) -> DataFrame:
        unmerged = self.sightings.read(since=first_unmerged)
        start_micros = unmerged.agg(F.unix_micros(F.min("captured_at"))).first()[0]
        replay_start = F.timestamp_micros(F.lit(start_micros))
        affected_ids = unmerged.select("listing_id").distinct()
        replayed = self.sightings.read_from("captured_at", start_micros)
        is_merged = (F.col(BATCH_COLUMN) < first_unmerged).alias("is_merged")
        replayed = replayed.select(
            "listing_id", *CARD_ORDER, *TRACKED_COLUMNS, is_merged
        )

        seed_version = F.min(
            F.struct(
                "version", F.col("valid_from").alias("captured_at"), *TRACKED_COLUMNS
            )
        )
        seed_rows = (
            self.versions.read(among=affected_ids)
            .where(F.col("valid_to").isNull() | (F.col("valid_to") >= replay_start))
            .groupBy("listing_id")
            .agg(
                seed_version.alias("held"),
                F.sum("sightings").alias("sightings"),
                F.lit(False).alias("is_merged"),
            )
            .select("listing_id", "held.*", "sightings", "is_merged")
            .where(F.col("captured_at") < replay_start)
        )
        if first_unmerged:
            seed_rows = materialize_as_table(seed_rows)
        return versions_of(
            replayed.unionByName(seed_rows, allowMissingColumns=True),
            affected_ids if first_unmerged else None,
        )
