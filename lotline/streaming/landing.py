"""Incrementally feed a stored table to a file stream in arrival order, regardless of its file count or growth.

A file stream can neither split files nor sort. Each run therefore copies the new rows into slices, one per range of
arrival time, and moves them into a landing folder one at a time. New files are read twice, regardless of the number
of slices: once to compute the slice boundaries from arrival times, and once for a single partitioned write.

Each run stores a manifest, a table of the source files. The next run detects new files by joining its manifest to the
previous one, so file lists are never collected to the driver. A run is committed once a marker file records its folder.
A run that fails before committing has no effect; one that fails afterwards resumes from its staged slices, even if the
source has changed in the meantime.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators.skew import join_narrow, build_bloom_filter
from lotline.schemas import TABLE_SCHEMAS
from lotline.session import materialize_as_table
from lotline.sources.folders import (
    InvalidInputError,
    has_content,
    make_folder,
    matching_paths,
    move,
    read_note,
    write_note,
)
from lotline.sources.small_files import read_binary_files
from lotline.sources.tables import (
    PARTITION_COLUMNS,
    read_table_recursive,
    save_table,
    table_path,
)

# The column that holds each table's arrival time.
ARRIVAL_TIME_COLUMNS = {
    "listing_cards": "received_at",
    "result_pages": "captured_at",
    "detail_probes": "requested_at",
}

MANIFEST_SCHEMA = "file string, bytes bigint, modified_at timestamp, file_key bigint"
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def list_source_files(spark: SparkSession, source: str) -> DataFrame:
    """Return a table's current manifest without opening any file. A rewritten file gets a new ``file_key``."""
    files_df = read_binary_files(spark, source).select(
        *_FILE_METADATA_COLUMNS, F.xxhash64(*_FILE_METADATA_COLUMNS)
    )
    return files_df.toDF(*StructType.fromDDL(MANIFEST_SCHEMA).names)


def find_first_misplaced_file(table: str) -> Column:
    """Aggregate a manifest to the first file under a ``<column>=<value>/`` folder whose value would be lost on read."""
    data_columns = [
        name
        for name in StructType.fromDDL(TABLE_SCHEMAS[table]).names
        if name not in PARTITION_COLUMNS
    ]
    return F.min(
        F.when(
            F.col("file").rlike(
                rf"/{table}\.parquet/(.*/)?({'|'.join(data_columns)})=[^/]*/"
            ),
            F.col("file"),
        )
    )


def raise_if_misplaced(file: str | None) -> None:
    """Raise ``InvalidInputError`` if ``find_first_misplaced_file`` found a file."""
    if file:
        raise InvalidInputError(
            f"Only {' and '.join(PARTITION_COLUMNS)} can be read from folder names: {file}"
        )


class LandingTable:
    """The landing copy of a table under ``folder``. ``trim`` selects the rows and values that the stream needs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        trim: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.table = table
        self.trim = trim
        self.landed = table_path(folder, table)
        self.runs = f"{folder}/{table}_runs"

    def slices(self, data_dir: str, min_slices: int, slice_bytes: int) -> Iterator[str]:
        """Land pending and new rows one slice at a time, yielding the path of each slice.

        New rows are split into ``min_slices`` slices, or more if needed to keep each near ``slice_bytes``. Rows with
        the same arrival time always share a slice, and rows with a null arrival time come last.
        """
        make_folder(self.spark, self.landed)
        yield from self._release()
        if self._prepare(table_path(data_dir, self.table), min_slices, slice_bytes):
            yield from self._release()

    def manifest(self) -> DataFrame:
        """Return the source files recorded by the last run: ``file``, ``bytes``, ``modified_at`` and ``file_key``."""
        manifest_paths = [
            f"{self.runs}/{run_id}/manifest" for run_id in self._last_run()
        ]
        manifest_df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(*manifest_paths)
        return manifest_df if manifest_paths else manifest_df.limit(0)

    def _notes(self) -> list[str]:
        return sorted(matching_paths(self.spark, f"{self.runs}/*.txt"))

    def _last_run(self) -> list[str]:
        return [
            read_note(self.spark, marker_path) for marker_path in self._notes()[-1:]
        ]

    def _release(self) -> Iterator[str]:
        """Move the last run's pending slices to the landing folder, earliest first."""
        for run_id in self._last_run():
            pending_paths = matching_paths(
                self.spark, f"{self.runs}/{run_id}/slices/slice=*"
            )
            for slice_number, slice_path in sorted(
                (int(path.rpartition("=")[2]), path) for path in pending_paths
            ):
                move(
                    self.spark,
                    slice_path,
                    landed_path := f"{self.landed}/{run_id}-{slice_number:06d}",
                )
                yield landed_path

    def _prepare(self, source: str, min_slices: int, slice_bytes: int) -> bool:
        """Write the manifest and slices of a new run and commit it. Return False if there are no new files."""
        files_df = list_source_files(self.spark, source)
        known_files_df = self.manifest().select(
            "file_key", F.lit(True).alias("is_known")
        )
        diff_df = files_df.join(known_files_df, "file_key", "full")
        is_new = F.col("is_known").isNull()
        new_bytes, known_count, missing_count, misplaced_file = diff_df.agg(
            F.sum(F.when(is_new, F.col("bytes"))),
            F.count("is_known"),
            F.count_if(F.col("file").isNull()),
            find_first_misplaced_file(self.table),
        ).first()
        raise_if_misplaced(misplaced_file)
        if not new_bytes:
            return False

        run_number = len(self._notes())
        run_id = f"{run_number:08d}-{uuid.uuid4().hex}"
        file_keys_df = save_table(files_df, f"{self.runs}/{run_id}/manifest").select(
            "file_key"
        )
        if missing_count or (not known_count and has_content(self.spark, self.landed)):
            # Files were rewritten or compacted, so new rows can only be found by a row-level comparison.
            rows_df = self._rows_of(source, file_keys_df)
            landed_df = self.spark.read.schema(rows_df.schema).parquet(
                self.landed, recursiveFileLookup=True
            )
            rows_df = materialize_as_table(rows_df.exceptAll(landed_df))
        else:
            rows_df = self._rows_of(
                source,
                file_keys_df.join(known_files_df, "file_key", "left_anti"),
                skip_others=known_count > 0,
            )
        self._write_slices(
            rows_df,
            max(min_slices, math.ceil(new_bytes / slice_bytes)),
            f"{self.runs}/{run_id}/slices",
        )
        write_note(self.spark, f"{self.runs}/{run_number:08d}.txt", run_id)
        return True

    def _rows_of(
        self, source: str, file_keys_df: DataFrame, skip_others: bool = False
    ) -> DataFrame:
        """Read the rows of the given files. Files added or modified since the listing are left for the next run."""
        rows_df = read_table_recursive(self.spark.read, source, self.table).withColumn(
            "file_key", F.xxhash64(*_FILE_METADATA_COLUMNS)
        )
        if skip_others:
            # Spark pushes file metadata filters down to the file listing, so pruned files are never opened.
            rows_df = rows_df.where(build_bloom_filter(file_keys_df))
        return self.trim(
            join_narrow(rows_df, file_keys_df, ["file_key"], "left_semi").drop(
                "file_key"
            )
        )

    def _write_slices(self, df: DataFrame, count: int, path: str) -> None:
        """Split rows at approximate arrival-time quantiles, writing each slice as enough files to use all cores."""
        arrival_time = F.unix_micros(ARRIVAL_TIME_COLUMNS[self.table])
        quantiles = df.agg(
            F.percentile_approx(
                arrival_time, [i / count for i in range(count)], 100 * count
            )
        ).first()[0]
        hash_bucket = F.pmod(
            F.hash(arrival_time), F.lit(self.spark.sparkContext.defaultParallelism)
        )
        sliced_df = df.withColumns(
            {
                "slice": _bucketize_time(
                    arrival_time, sorted(set(quantiles or []))[1:]
                ),
                "lot": hash_bucket,
            }
        )
        sliced_df.hint("rebalance", "slice", "lot").drop("lot").write.partitionBy(
            "slice"
        ).parquet(path)


def _bucketize_time(time: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` at or before ``time``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_bucket = _bucketize_time(time, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(
        time < boundaries[mid], _bucketize_time(time, boundaries[:mid], offset)
    ).otherwise(upper_bucket)
