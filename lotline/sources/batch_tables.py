"""Parquet tables stored as one directory per batch.

A batch is committed once Spark has written the ``_SUCCESS`` marker to its directory. A job that fails midway
therefore leaves the table unchanged, a committed batch is never rewritten, and write cost scales with the
batch size rather than the table size. Only one job may write to a table at a time.

A small manifest lists the most recent batches, so accessing them never requires a full directory listing. It is
written before the batch it adds, so the marker remains the source of truth. Without it, the directories are listed.

A batch label may encode the batch's time range, which lets time-based lookups prune non-overlapping batches.
Each batch also stores a copy of the previous manifest. Lookups that reach further back follow this chain, so
their cost depends on how late the rows arrive rather than on the age of the table.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.times import MICROS_PER_SECOND
from lotline.operators.ranges import build_range_filter
from lotline.operators.skew import join_lookup, latest_per_key, build_bloom_filter
from lotline.session import session_setting
from lotline.sources.folders import (
    SUCCESS_MARKER,
    exists,
    matching_paths,
    overwrite_note,
    read_note,
    remove_own,
)

BATCH_COLUMN = "batch_no"
DELETED_COLUMN = "is_deleted"
DEFAULT_BATCH_COUNT = 3

_PREVIOUS_BATCHES_FILE = "_earlier.json"
_MAX_TIME_MICROS = 1 << 62
_TIME_RANGE_PATTERN = re.compile(r"from(-?\d+)to(-?\d+)reach(-?\d+)")


class _TimeRange(NamedTuple):
    """A time range in microseconds. For a batch, ``reach`` is the high-water mark over it and all earlier batches."""

    first: int = -_MAX_TIME_MICROS
    last: int = _MAX_TIME_MICROS
    reach: int = _MAX_TIME_MICROS

    @classmethod
    def of_rows(
        cls, df: DataFrame, *time_columns: str, margin_seconds: int = 0
    ) -> _TimeRange:
        bounds = F.array_min(F.array(*map(F.min, time_columns))), F.array_max(
            F.array(*map(F.max, time_columns))
        )
        first, last = df.agg(*map(F.unix_micros, bounds)).first()
        margin = margin_seconds * MICROS_PER_SECOND
        return (
            cls(_MAX_TIME_MICROS, -_MAX_TIME_MICROS)
            if first is None
            else cls(first - margin, last + margin)
        )

    @classmethod
    def of_label(cls, label: str) -> _TimeRange:
        """Parse a batch label. A label without a time range is treated as unbounded."""
        match = _TIME_RANGE_PATTERN.fullmatch(label)
        return cls(*map(int, match.groups())) if match else cls()

    @property
    def label(self) -> str:
        return f"from{self.first}to{self.last}reach{self.reach}"

    def overlaps(self, other: _TimeRange) -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)

    def holds(self, time: str) -> Column:
        if self.first > self.last:
            return F.lit(False)
        return F.col(time).between(
            F.timestamp_micros(F.lit(self.first)), F.timestamp_micros(F.lit(self.last))
        )


class BatchLog:
    """An append-only table. Each row stores its batch number in ``batch_no``."""

    # Number of committed batches listed in the manifest.
    RECENT = 32

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, {BATCH_COLUMN} bigint"
        self._pointer = f"{path}/_recent.json"

    def recent(self) -> dict[int, str]:
        """Return the labels of at least the last ``RECENT`` committed batches, keyed by batch number."""
        if exists(self.spark, self._pointer):
            # Treat a partial manifest (write in progress, or writer killed) as missing.
            with suppress(ValueError, Py4JJavaError):
                *committed, pending = json.loads(read_note(self.spark, self._pointer))
                return dict(
                    committed
                    + [pending]
                    * exists(self.spark, f"{self.folder(*pending)}/{SUCCESS_MARKER}")
                )
        return self._listed()

    def batches(self, since: int = 0) -> dict[int, str]:
        """Return the labels of committed batches from ``since`` onward, keyed by batch number."""
        labels = self.recent()
        if len(labels) >= self.RECENT and since < min(labels):
            labels = self._listed()
        return {
            batch_no: label for batch_no, label in labels.items() if batch_no >= since
        }

    def next_batch(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max(self.recent(), default=-1) + 1

    def read(self, since: int = 0) -> DataFrame:
        """Read the committed batches from batch number ``since`` onward."""
        return self._rows(self.batches(since))

    def read_around(
        self, df: DataFrame, time: str, margin_seconds: int = 0
    ) -> DataFrame:
        """Read the stored rows within the ``time`` range of ``df``, extended by a margin at both ends."""
        time_range = _TimeRange.of_rows(df, time, margin_seconds=margin_seconds)
        return self._rows(self._overlapping(time_range)).where(time_range.holds(time))

    def read_from(self, time: str, micros: int) -> DataFrame:
        """Read the stored rows whose ``time`` is at or after ``micros``, in microseconds since the epoch."""
        return self._rows(self._overlapping(_TimeRange(micros))).where(
            F.col(time) >= F.timestamp_micros(F.lit(micros))
        )

    def time_label(self, df: DataFrame, *time_columns: str) -> str:
        """Build the next batch's label from the time range of ``df``. Lookups may use any of ``time_columns``."""
        return self._label(_TimeRange.of_rows(df, *time_columns))

    def append(self, df: DataFrame, batch_no: int, label: str = "") -> None:
        """Write a batch unless it is already committed, overwriting partial output from a failed attempt."""
        if batch_no in self.batches(since=batch_no):
            return
        recent_batches = sorted(self.recent().items())[-self.RECENT :]
        overwrite_note(
            self.spark, self._pointer, json.dumps([*recent_batches, (batch_no, label)])
        )
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_no).cast("bigint")).to(
            StructType.fromDDL(self.schema)
        )
        writer = batch_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        # Spark's default timestamp encoding has no statistics, which would prevent file skipping on time filters.
        with session_setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            writer.parquet(self.folder(batch_no, label))
        overwrite_note(
            self.spark,
            f"{self.folder(batch_no, label)}/{_PREVIOUS_BATCHES_FILE}",
            json.dumps(recent_batches),
        )

    def unseen(self, df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
        """Return the rows whose keys are not yet in the log.

        Rows with equal keys are duplicates and share the same ``time``. Only the time range of ``df`` therefore
        needs to be scanned, and duplicates are detected however late they arrive. The log usually has no rows
        in that range, in which case the anti join is skipped.
        """
        return (
            self._unseen(df, keys, time, _TimeRange.of_rows(df, time))
            if self.recent()
            else df
        )

    def append_unseen(
        self, df: DataFrame, batch_no: int, keys: Sequence[str], time: str
    ) -> DataFrame:
        """Deduplicate, append and return the ``unseen`` rows. Replaying a batch returns the same result.

        The batch is labelled with its ``time`` range, so all lookups on a log must use the same time column.
        """
        time_range = _TimeRange.of_rows(df, time)
        self.append(
            self._unseen(df, keys, time, time_range).distinct(),
            batch_no,
            self._label(time_range),
        )
        return self.read(since=batch_no)

    def folder(self, batch_no: int, label: str = "") -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/batch-{batch_no:08d}" + (f"-{label}" if label else "")

    def _rows(self, batches: dict[int, str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(self.folder(*batch) for batch in batches.items())
        )
        return df if batches else df.limit(0)

    def _overlapping(self, time_range: _TimeRange) -> dict[int, str]:
        """Return the committed batches that may contain rows within ``time_range``."""
        labels = self._back_to(time_range.first)
        return {
            batch_no: label
            for batch_no, label in labels.items()
            if _TimeRange.of_label(label).overlaps(time_range)
        }

    def _back_to(self, micros: int) -> dict[int, str]:
        """Collect batches along the manifest chain until no earlier one can have rows at or after ``micros``."""
        labels = page = self.recent()
        while (
            len(page) >= self.RECENT
            and _TimeRange.of_label(page[min(page)]).reach >= micros
        ):
            try:
                page = dict(
                    json.loads(
                        read_note(
                            self.spark,
                            f"{self.folder(*min(page.items()))}/{_PREVIOUS_BATCHES_FILE}",
                        )
                    )
                )
            except (ValueError, Py4JJavaError):
                # The job was killed after committing that batch but before writing its manifest copy.
                return self._listed()
            labels = page | labels
        return labels

    def _label(self, time_range: _TimeRange) -> str:
        high_water_mark = max(
            [
                time_range.last,
                *(_TimeRange.of_label(label).reach for label in self.recent().values()),
            ]
        )
        return time_range._replace(reach=high_water_mark).label

    def _unseen(
        self, df: DataFrame, keys: Sequence[str], time: str, time_range: _TimeRange
    ) -> DataFrame:
        if not (batches := self._overlapping(time_range)):
            return df
        existing_keys = self._rows(batches).where(time_range.holds(time)).select(*keys)
        return (
            df
            if existing_keys.isEmpty()
            else join_lookup(df, existing_keys.distinct(), keys, "left_anti")
        )

    def _listed(self) -> dict[int, str]:
        marker_paths = matching_paths(
            self.spark, f"{self.path}/batch-*/{SUCCESS_MARKER}"
        )
        name_parts = [
            marker_path.split("/")[-2].removeprefix("batch-").partition("-")
            for marker_path in marker_paths
        ]
        return {int(batch_no): label for batch_no, _, label in name_parts}


class SnapshotTable:
    """A report published as a full snapshot per batch. Lookup, write and expiry costs do not grow with history.

    A run retains its last ``keep`` snapshots, so in-flight reads can finish while new ones are published, and
    deletes its older ones. Snapshots written by earlier runs are never deleted.
    """

    KEEP = 10

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = KEEP):
        if keep < 1:
            raise ValueError("The current edition has to be kept.")
        self.log = BatchLog(spark, path, schema)
        self.keep = keep
        self._own: deque[str] = deque()

    def publish(self, df: DataFrame, batch_no: int) -> None:
        """Publish ``df`` as the current snapshot, unless this batch has already been published."""
        if batch_no >= self.log.next_batch():
            self.log.append(df, batch_no)
            self._own.append(self.log.folder(batch_no))
        if len(self._own) > self.keep:
            remove_own(self.log.spark, self._own.popleft())

    def current(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        return self.log.read(since=self.log.next_batch() - 1).drop(BATCH_COLUMN)


class KeyedTable:
    """A table with one row per key, stored as a change log in which the latest row wins.

    Every ``FULL_EVERY``-th batch is a full snapshot, so a read never opens more than that many directories.
    Older directories are no longer read and can be left to the storage retention policy.

    If the first key is an id, ``by_range`` range-partitions the table so that selective reads skip most files.
    """

    FULL_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        by_range: bool = False,
    ):
        self.log = BatchLog(spark, path, f"{schema}, {DELETED_COLUMN} boolean")
        self.keys, self.by_range = list(keys), by_range

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``among``, a DataFrame of some key columns."""
        changes = self._changes()
        if among is not None and self.log.recent():
            if self.by_range:
                changes = changes.where(build_range_filter(among, self.keys[0]))
            changes = changes.where(build_bloom_filter(among)).join(
                among, among.columns, "left_semi"
            )
        return self._current(changes).drop(DELETED_COLUMN)

    def merge(self, changes: DataFrame, batch_no: int, label: str = "") -> None:
        """Upsert rows by key. Rows where ``is_deleted`` is true delete their key."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        if batch_no and batch_no % self.FULL_EVERY == 0:
            stored = self._changes()
            changes = self._current(
                stored.unionByName(
                    changes.withColumn(BATCH_COLUMN, F.lit(batch_no)).to(stored.schema)
                )
            )
        if self.by_range:
            changes = changes.repartitionByRange(*self.keys).sortWithinPartitions(
                *self.keys
            )
        self.log.append(changes, batch_no, label)

    def _changes(self) -> DataFrame:
        for list_batches in (self.log.recent, self.log.batches):
            if snapshot_batches := [
                batch_no
                for batch_no in list_batches()
                if batch_no % self.FULL_EVERY == 0
            ]:
                return self.log.read(since=max(snapshot_batches))
        return self.log.read()

    def _current(self, changes: DataFrame) -> DataFrame:
        value_columns = changes.drop(*self.keys, BATCH_COLUMN).columns
        return latest_per_key(changes, self.keys, [BATCH_COLUMN], value_columns).where(
            ~F.col(DELETED_COLUMN)
        )


def split_by_time(df: DataFrame, time: str, count: int) -> list[DataFrame]:
    """Split a DataFrame into ``count`` batches covering equal ``time`` intervals, oldest first."""
    if count < 1:
        raise ValueError(f"A table cannot be cut into {count} batches.")
    first, last = (
        bound or 0
        for bound in df.agg(
            F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
        ).first()
    )
    boundaries = [
        F.timestamp_micros(F.lit(first + (last + 1 - first) * i // count))
        for i in range(count + 1)
    ]
    return [
        df.where((F.col(time) >= start) & (F.col(time) < end))
        for start, end in pairwise(boundaries)
    ]
