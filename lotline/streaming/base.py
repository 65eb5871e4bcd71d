"""Shared infrastructure for streaming jobs: file sources, checkpointing, and backfills from stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotline.operators.listings import filter_complete_cards
from lotline.schemas import REQUIRED_FIELDS
from lotline.session import is_local, session_setting
from lotline.sources.batch_tables import DEFAULT_BATCH_COUNT
from lotline.sources.folders import exists
from lotline.sources.tables import read_table_recursive, table_path
from lotline.streaming.in_place import InPlaceSource
from lotline.streaming.landing import LandingTable

# A backlog is processed in micro-batches of about this size, with a checkpoint after each.
MAX_BYTES_PER_BATCH = 256 * 2**30

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_NOTE_EVERY_SECONDS = 10


def read_table_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``path``, using the schema of a crawl table."""
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return read_table_recursive(
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader,
        path,
        table,
    )


def select_complete_cards(cards: DataFrame, *names: str) -> DataFrame:
    """Select the ID, arrival time and named columns of complete cards. Other required fields become empty strings."""
    blank_columns = [
        F.lit("").alias(name) for name in REQUIRED_FIELDS if name not in names
    ]
    return filter_complete_cards(cards).select(
        "card_id", "received_at", *names, *blank_columns
    )


class StreamJob(ABC):
    """Base class for jobs that stream new table files from a data directory and maintain tables in ``folder``."""

    inputs: tuple[str, ...] = ("listing_cards",)
    needs_arrival_order = False
    # Whether a backfill may read the job's single input table directly instead of copying it.
    reads_in_place = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers keyed by name, given one stream per table in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def needed(self, table: DataFrame) -> DataFrame:
        """Prune an input table to what a backfill copies: the data ``sinks`` needs, plus row IDs and arrival times."""
        return table

    def note_progress(self, query: StreamingQuery) -> None:
        """Persist the observed metrics from a query's recent batches, if the job collects any."""

    def start(
        self,
        data_dir: str,
        batch_bytes: int = MAX_BYTES_PER_BATCH,
        **trigger: str | bool,
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with a trigger such as ``processingTime="1 minute"``."""
        is_backfill = data_dir == self._landing
        if not is_backfill and exists(self.spark, self._landing):
            raise FileExistsError(
                f"{self.folder} belongs to a backfill. Run that again to add the new files."
            )
        # A size limit splits batches at file boundaries, which could spread one arrival-time range across batches.
        max_bytes = None if is_backfill or self.needs_arrival_order else batch_bytes
        streams = [
            read_table_stream(self.spark, table_path(data_dir, name), name, max_bytes)
            for name in self.inputs
        ]
        with session_setting(
            self.spark,
            _SHUFFLE_PARTITIONS_SETTING,
            _get_state_partition_count(self.spark),
        ):
            return [
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.sinks(*streams).items()
            ]

    def run(
        self,
        data_dir: str,
        batch_bytes: int = MAX_BYTES_PER_BATCH,
        **trigger: str | bool,
    ) -> None:
        """Call ``start`` and block until all queries terminate or one fails."""
        queries = active_queries = self.start(data_dir, batch_bytes, **trigger)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_NOTE_EVERY_SECONDS)
                ]
                for query in active_queries:
                    self.note_progress(query)
        finally:
            for query in queries:
                query.stop()
            for query in queries:
                self.note_progress(query)

    def catch_up(self, data_dir: str) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.run(data_dir, availableNow=True)

    def backfill(
        self,
        data_dir: str,
        batches: int = DEFAULT_BATCH_COUNT,
        batch_bytes: int = MAX_BYTES_PER_BATCH,
    ) -> DataFrame:
        """Process the stored rows that no earlier backfill has processed, and return the result.

        Each micro-batch covers a complete arrival-time range. There are at least ``batches`` of them, and more if
        needed to keep each near ``batch_bytes``; neither setting affects the result. An interrupted backfill resumes
        when rerun.

        A job with ``reads_in_place`` splits batches at the source table's file boundaries instead, provided the files
        are small enough on the first run. Its folder can then be reused by a live stream of the same table.
        """
        source = InPlaceSource(self.spark, self.folder, data_dir, self.inputs[0])
        has_checkpoint, has_landing = (
            exists(self.spark, path)
            for path in (f"{self.folder}/progress", self._landing)
        )
        can_start_in_place = (
            self.reads_in_place and not has_checkpoint and not has_landing
        )
        if source.has_begun() or (
            can_start_in_place and source.can_be_cut(batches, batch_bytes)
        ):
            self.run(
                data_dir,
                min(source.admit() // batches or batch_bytes, batch_bytes),
                availableNow=True,
            )
            # The stream also consumed any files that arrived just before it started, so add those to the manifest.
            source.admit()
            return self.result()
        if has_checkpoint and not has_landing:
            raise FileExistsError(
                f"{self.folder} belongs to a live stream. Follow its input to add the new files."
            )
        landing_tables = [
            LandingTable(self.spark, self._landing, name, self.needed)
            for name in self.inputs
        ]
        is_caught_up = False
        for _ in zip_longest(
            *(
                landing.slices(data_dir, batches, batch_bytes)
                for landing in landing_tables
            )
        ):
            self.catch_up(self._landing)
            is_caught_up = True
        if not is_caught_up:
            self.catch_up(self._landing)
        return self.result()

    @property
    def _landing(self) -> str:
        return f"{self.folder}/landing"


def _get_state_partition_count(spark: SparkSession) -> str:
    """Return the state partition count. Spark never coalesces them, so local mode defaults to one per core, not 200."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        return str(spark.sparkContext.defaultParallelism)
    return spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)


def batch_sink(
    stream: DataFrame, output_mode: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``handler``, which must be idempotent.

    The batch is cached and fully materialized exactly once, so the stream's state advances even if ``handler``
    skips an already processed batch, and ``handler`` can read the batch repeatedly without recomputing it.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_cached_batch)


def parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").option("path", path)
