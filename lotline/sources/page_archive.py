"""Archive captured pages in a layout that lets a scrape read little more HTML than it parses.

Captures arrive unordered, so every file contains some of the first three pages and some pages of any given crawl,
which defeats data skipping. The archive is partitioned by whether a page is within the page limit, and each partition
is range-partitioned by crawl and page. Each file then covers one contiguous range that any reader can prune using
Parquet statistics.

HTML compresses about 20x, so a file may hold more data than one task should sort. Such a file is assembled from
several sorted runs, concatenated in arbitrary order. Row groups are kept small because a task buffers a whole row
group in memory while reading or writing it, and a row group cannot be split across tasks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.skew import HotKeys
from lotline.session import resolve_output_dir, session_setting
from lotline.sources.folders import (
    has_content,
    publish,
    resolve_published_path,
    remove_own,
    get_size_bytes,
)
from lotline.sources.small_files import compact_into_table

TARGET_FILE_BYTES = 256 << 20
# Approximate upper bound on the uncompressed HTML sorted by one task.
SORT_BYTES = 256 << 20
# Matches Spark's default minimum file split size.
ROW_GROUP_BYTES = 4 << 20
ARCHIVE_ORDER = ("within_limit", "crawl_id", "page_no", "capture_id")

# Approximate size of a page row relative to a card row.
PAGE_OVERHEAD = 100


def write_page_archive(
    captures: DataFrame, path: str, max_pages: int, num_files: int
) -> None:
    """Overwrite the archive at ``path`` with the deduplicated captures, in about ``num_files`` evenly sized files.

    Captures are stored unmodified. The HTML is shuffled into sorted runs, and shuffled again if a file spans several
    runs. Duplicates are dropped within each run; hot keys are also deduplicated beforehand, map-side, to avoid skew.
    """
    regular_df, hot_df = HotKeys.find(
        captures, ["capture_id"], row_cost=PAGE_OVERHEAD
    ).split(captures)
    pages = (
        regular_df
        if hot_df is None
        else regular_df.unionByName(hot_df.dropDuplicates(["capture_id"]))
    )
    _write_sorted(pages, path, max_pages, num_files)


def archive_saved_pages(
    pages: DataFrame, path: str, max_pages: int, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write pages read from one small file each to a new archive. Never overwrites an existing archive.

    Sorting scans its input twice, and opening small files dominates the cost. The pages are therefore first compacted,
    unsorted, into a staging table in the shared directory. Its size also determines how many files of ``file_bytes``
    the archive needs.
    """
    spark = pages.sparkSession
    if has_content(spark, resolve_published_path(spark, path)):
        raise FileExistsError(
            f"{path} holds captured pages already. Name another output folder."
        )
    staging_path = resolve_output_dir(spark, None, "packed-pages")
    try:
        compacted_df = compact_into_table(pages, staging_path)
        _write_sorted(
            compacted_df,
            path,
            max_pages,
            max(1, round(get_size_bytes(spark, staging_path) / file_bytes)),
        )
    finally:
        remove_own(spark, staging_path)


def estimate_sort_tasks(pages: DataFrame) -> int:
    """Return the number of tasks needed for each to sort at most ``SORT_BYTES`` of HTML."""
    html_bytes = pages.agg(F.sum(F.octet_length("html"))).first()[0]
    return max(1, ceil((html_bytes or 0) / SORT_BYTES))


def _write_sorted(pages: DataFrame, path: str, max_pages: int, num_files: int) -> None:
    runs_per_file = ceil(estimate_sort_tasks(pages) / num_files)
    pages = pages.withColumn("within_limit", F.col("page_no").between(1, max_pages))
    partitioned_df = pages.repartitionByRange(
        num_files * runs_per_file, *ARCHIVE_ORDER
    ).dropDuplicates(ARCHIVE_ORDER)
    sorted_df = partitioned_df.sortWithinPartitions(*ARCHIVE_ORDER)
    if runs_per_file > 1:
        file_index = F.floor(F.spark_partition_id() / runs_per_file).cast("int")
        sorted_df = (
            sorted_df.withColumn("_file", file_index)
            .repartitionById(num_files, "_file")
            .drop("_file")
        )
    write_options = {"maxRecordsPerFile": 0, "parquet.block.size": ROW_GROUP_BYTES}
    # Allow more concurrent writers than ``within_limit`` has values; otherwise Spark re-sorts each task by that column.
    with session_setting(
        pages.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
    ):
        publish(sorted_df, path, "parquet", partitionBy="within_limit", **write_options)


def archive_file_index() -> Column:
    """Return the index of a row's archive file. Each task writes at most one file per ``within_limit`` partition."""
    task_index = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast(
        "bigint"
    )
    return task_index + F.col("within_limit").cast("int")
