"""Readers for captured result pages, stored as Parquet or as a directory of raw HTML files in any encoding."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.schemas import HEADERS_TYPE, TABLE_SCHEMAS
from lotline.session import limit_python_batch_size
from lotline.sources import page_encodings
from lotline.sources.folders import InvalidInputError, resolve_published_path
from lotline.sources.small_files import read_binary_files

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(page_encodings)

_PAGE_PARTITION_PATTERN = "/crawl_id=(-?[0-9]+)/page_no=(-?[0-9]+)/[^/]+$"


def read_html_files(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read the HTML files under ``path`` as ``file``, ``modified_at``, ``encoding`` and ``html`` columns.

    The encoding is detected as in a browser. Pass ``encoding`` to override it if the files were transcoded when saved.
    Spark supports few encodings and fails on malformed bytes, so decoding runs in Python, where pages are sent anyway.
    """
    resolved_encoding = encoding and page_encodings.resolve_encoding_label(encoding)
    if encoding and not resolved_encoding:
        raise InvalidInputError(f"{path}: browsers know no encoding {encoding!r}.")

    def decode(contents: pa.Array) -> pa.Array:
        pages = [
            page_encodings.decode_page(content.as_py(), resolved_encoding)
            for content in contents
        ]
        return pa.array(
            pages, pa.struct({"encoding": pa.string(), "html": pa.string()})
        )

    limit_python_batch_size(spark)
    decoded_page = F.arrow_udf(decode, "encoding string, html string")("content")
    files_df = read_binary_files(spark, path).select(
        "_metadata.file_path", "modificationTime", decoded_page
    )
    return files_df.toDF("file", "modified_at", "page").select(
        "file", "modified_at", "page.*"
    )


def read_html_folder(
    spark: SparkSession, path: str, base_url: str, encoding: str | None = None
) -> DataFrame:
    """Read each HTML file under ``crawl_id=<id>/page_no=<n>/`` as a ``result_pages`` row, using ``read_html_files``.

    Raw files have no URL or response metadata, so ``url`` is set to ``base_url`` and ``headers`` is null.
    ``captured_at`` is the file's modification time, and ``capture_id`` is a hash of its path and that time.
    """
    files_df = read_html_files(spark, path, encoding)
    crawl_id, page_no = (
        F.regexp_extract("file", _PAGE_PARTITION_PATTERN, group) for group in (1, 2)
    )
    return files_df.where(F.col("file").rlike(_PAGE_PARTITION_PATTERN)).select(
        F.xxhash64("file", "modified_at").alias("capture_id"),
        crawl_id.cast("bigint").alias("crawl_id"),
        page_no.cast("int").alias("page_no"),
        F.lit(base_url).alias("url"),
        "html",
        F.lit(None).cast(HEADERS_TYPE).alias("headers"),
        F.lit(None).cast("string").alias("dom_modified"),
        F.col("modified_at").alias("captured_at"),
    )


def read_pages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    base_url: str | None = None,
) -> DataFrame:
    """Read result pages from ``parquet`` files, or from ``html`` files whose links resolve against ``base_url``."""
    if file_format == "parquet":
        schema = StructType.fromDDL(TABLE_SCHEMAS["result_pages"])
        return (
            spark.read.schema(schema)
            .parquet(resolve_published_path(spark, path))
            .select(schema.names)
        )
    if file_format != "html":
        raise ValueError(
            f"Pages are stored as 'parquet' or 'html', not as {file_format!r}."
        )
    if base_url is None:
        raise ValueError("HTML files need a base_url to resolve their links against.")
    return read_html_folder(spark, path, base_url)
