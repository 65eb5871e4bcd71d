"""Jobs that ingest listings and pages from JSON lines, CSV or raw HTML files, and archive pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.crawls import DEFAULT_PAGE_LIMIT
from lotline.operators.extract import next_page_link
from lotline.operators.layout import SITE_NAME
from lotline.operators.listings import clean_listings
from lotline.operators.ordering import sort_and_number
from lotline.schemas import LISTING_COLUMNS, RAW_COLUMNS, REPORT_COLUMNS, TABLE_SCHEMAS
from lotline.session import materialize, materialize_as_table, resolve_output_dir
from lotline.sources.csv_exports import (
    INDEXED,
    conform_legacy,
    filter_well_formed_records,
    misfit_records,
    read_export_files,
    split_exports,
)
from lotline.sources.csv_folders import write_listings_csv
from lotline.sources.csv_records import read_csv_files
from lotline.sources.folders import (
    InvalidInputError,
    resolve_published_path,
    get_size_bytes,
)
from lotline.sources.json_records import parse_records, read_record_lines
from lotline.sources.page_archive import (
    TARGET_FILE_BYTES,
    archive_saved_pages,
    archive_file_index,
    write_page_archive,
)
from lotline.sources.page_files import read_html_folder
from lotline.sources.small_files import compact_into_table
from lotline.sources.tables import (
    read_captures,
    read_exports,
    read_table,
    save_table,
    table_path,
)


def clean_records_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_name: str = SITE_NAME,
) -> DataFrame:
    """Clean raw listings delivered as JSON lines, and save them as CSV.

    Writes ``listings_csv``; lines that are not a complete JSON object go to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir, "records")
    records = parse_records(read_table(spark, data_dir, "card_records"))
    records = materialize(
        records.withColumn("payload", F.when(~F.col("is_readable"), F.col("payload")))
    )
    save_table(
        records.where(~F.col("is_readable")).select("record_id", "crawl_id", "payload"),
        f"{folder}/quarantine",
    )
    listings = clean_listings(
        records.where("is_readable").drop("payload", "is_readable"), site_name
    )
    write_listings_csv(listings, f"{folder}/listings_csv")
    return listings


def legacy_csv_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files in the legacy indexed layout to the current eleven-column schema.

    Writes ``listings_csv``; records with the wrong field count go to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir, "legacy")
    records = _quarantine_invalid_records(
        read_exports(spark, data_dir), folder, INDEXED
    )
    listings = conform_legacy(records.drop("layout"))
    write_listings_csv(listings, f"{folder}/listings_csv")
    return listings


def append_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union CSV exports of all layouts into one Parquet table, matching columns by name.

    Writes the ``listings`` table; records with the wrong field count go to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir, "exports")
    return save_table(
        _quarantine_invalid_records(read_exports(spark, data_dir), folder),
        f"{folder}/listings",
    )


def _quarantine_invalid_records(
    exports: DataFrame, folder: str, *layouts: str
) -> DataFrame:
    records = materialize(
        split_exports(exports.select("export_id", "content"), *layouts)
    )
    save_table(misfit_records(records), f"{folder}/quarantine")
    return filter_well_formed_records(records)


def html_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    base_url: str,
    output_dir: str | None = None,
    encoding: str | None = None,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest a folder of raw HTML files, partitioned as ``crawl_id=<id>/page_no=<n>/``, as result pages.

    Writes a new ``result_pages.parquet`` to ``output_dir``, which can then be the ``data_dir`` of any page job.
    The file layout matches ``compact_page_archive``, so scraping selected crawls or first pages skips the rest.
    Returns a manifest with each file's length, checksum and next-page link. Each file is decoded as a browser would
    decode it, unless ``encoding`` sets one encoding for all files.
    """
    folder = resolve_output_dir(spark, output_dir, "html")
    pages = read_html_folder(spark, data_dir, base_url, encoding)
    archive_saved_pages(
        pages, table_path(folder, "result_pages"), max_pages, file_bytes
    )
    manifest = read_captures(spark, folder).select(
        "crawl_id",
        "page_no",
        "url",
        "html",
        F.char_length("html").alias("html_chars"),
        F.sha2("html", 256).alias("html_sha256"),
    )
    return next_page_link(manifest)


def csv_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of small CSV files saved by crawls, in any mix of layouts, as exports.

    Writes a new ``csv_exports.parquet`` to ``output_dir``, which can then be the ``data_dir`` of any export job.
    Returns a manifest with each file's length and checksum.
    """
    folder = resolve_output_dir(spark, output_dir, "csv")
    exports = compact_into_table(
        read_export_files(spark, data_dir), table_path(folder, "csv_exports")
    )
    return exports.select(
        "crawl_id",
        "file_name",
        F.char_length("content").alias("chars"),
        F.sha2("content", 256).alias("sha256"),
    )


def jsonl_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a file or folder of JSON lines as ``raw_listings``; malformed lines go to ``quarantine`` unchanged.

    Returns every non-blank line with its ``status``. The quarantine table also records each line's source file.
    """
    folder = resolve_output_dir(spark, output_dir, "lines")
    is_readable = F.col("is_readable")
    error_columns = {
        "file": F.when(~is_readable, F.col("file")),
        "bad_line": F.when(~is_readable, F.col("payload")),
    }
    lines = materialize(
        read_record_lines(spark, data_dir).withColumns(error_columns).drop("payload")
    )
    save_table(
        lines.where(is_readable).select("crawl_id", *RAW_COLUMNS),
        f"{folder}/raw_listings",
    )
    save_table(
        lines.where(~is_readable).select("crawl_id", *error_columns),
        f"{folder}/quarantine",
    )
    status = F.when(is_readable, "ok").otherwise("unreadable").alias("status")
    return lines.select("crawl_id", status, *RAW_COLUMNS, "bad_line")


def large_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a single CSV file of listings, too large for one worker, into a typed table, preserving row order.

    ``data_dir`` is the file itself, which is rejected unless its header has Price and City. In the ``listings``
    table, ``row_no`` is 0-based and contiguous. Records with the wrong field count go to ``quarantine`` with their
    original record numbers.
    """
    files, records = read_csv_files(spark, data_dir, REPORT_COLUMNS).refuse_problems()
    if (file_count := files.count()) != 1:
        raise InvalidInputError(
            f"{data_dir}: one file with a header is needed, not {file_count}."
        )
    malformed = (
        records.dropna(subset="misfit")
        .select(F.col("row_no") + 1, "misfit")
        .toDF("record_no", "record")
    )
    folder = resolve_output_dir(spark, output_dir, "csv")
    malformed = materialize_as_table(malformed)
    listings = records.where(F.col("misfit").isNull()).select(
        "row_no", *LISTING_COLUMNS
    )
    if not malformed.isEmpty():
        numbered = sort_and_number(materialize_as_table(listings), ["row_no"])
        listings = numbered.withColumn("row_no", F.col("position") - 1).drop("position")
    listings = save_table(listings, f"{folder}/listings")
    save_table(malformed, f"{folder}/quarantine")
    return listings


def compact_page_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = DEFAULT_PAGE_LIMIT,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Deduplicate and compact captured pages so that reads of selected crawls or first pages can skip the rest.

    Writes ``result_pages.parquet`` to ``output_dir``, which may be the input folder and can then be the ``data_dir``
    of any page job. Files are about ``file_bytes`` each, assuming the same compression ratio as the input.
    Returns a manifest with one row per capture.
    """
    captures = read_table(spark, data_dir, "result_pages")
    row_count, distinct_count = captures.agg(
        F.count("*"), F.count_distinct("capture_id")
    ).first()
    estimated_bytes = (
        get_size_bytes(
            spark, resolve_published_path(spark, table_path(data_dir, "result_pages"))
        )
        * distinct_count
        / max(row_count, 1)
    )
    path = table_path(resolve_output_dir(spark, output_dir, "archive"), "result_pages")
    write_page_archive(
        captures, path, max_pages, max(1, round(estimated_bytes / file_bytes))
    )
    archive = spark.read.schema(
        f"{TABLE_SCHEMAS['result_pages']}, within_limit boolean"
    ).parquet(path)
    return archive.select(
        *("capture_id", "crawl_id", "page_no", "url", "dom_modified", "captured_at"),
        F.sha2("html", 256).alias("html_sha256"),
        F.array_size("headers").alias("header_count"),
        "within_limit",
        archive_file_index().alias("file_no"),
    )
