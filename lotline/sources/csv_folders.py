"""Read and write listings as CSV files and directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.schemas import LISTING_COLUMNS, LISTING_SCHEMA
from lotline.sources.csv_exports import conform_legacy
from lotline.sources.csv_records import read_csv_files
from lotline.sources.folders import publish, resolve_published_path

# RFC 4180. Spark's defaults would escape with a backslash and trim every value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Replace the CSV output at ``path`` once the write completes, preserving outer spaces, quotes and newlines.

    With ``folder_per``, the output is partitioned by those columns, and only the
    partitions that receive rows are overwritten.
    """
    if folder_per:
        writer = (
            rows.write.mode("overwrite")
            .partitionBy(*folder_per)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.options(**_CSV_OPTIONS, emptyValue="").csv(path)
    else:
        publish(rows, path, "csv", **_CSV_OPTIONS, emptyValue="")


def write_listings_csv(listings: DataFrame, path: str) -> None:
    """Write the listing columns present in raw or cleaned listings, in schema order, without ids or position."""
    write_csv(
        listings.select([name for name in LISTING_COLUMNS if name in listings.columns]),
        path,
    )


def read_saved_listings(
    spark: SparkSession, path: str, more_columns: Sequence[str] = ()
) -> DataFrame:
    """Read cleaned listings written by ``write_listings_csv``. A header mismatch fails the job.

    ``more_columns`` declares trailing or partition columns in DDL form, such as ``"search_id bigint"``.
    """
    reader = spark.read.schema(", ".join([LISTING_SCHEMA, *more_columns]))
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    return reader.csv(resolve_published_path(spark, path))


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the eleven listing columns from CSV files of any size and layout, dropping malformed records.

    Raises if a file's header has no listing columns. Use ``read_csv_files`` to also get the dropped records.
    """
    records = read_csv_files(spark, path).refuse_problems().records
    return records.where(F.col("misfit").isNull()).select(*LISTING_COLUMNS)


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the legacy indexed layout and conform them to the current one."""
    return conform_legacy(read_listings_csv(spark, path))
