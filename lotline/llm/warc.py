"""Read WARC files (ISO 28500) into a DataFrame of records."""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import extract_first_match
from lotline.llm.shared_files import resolve_filesystem
from lotline.operators.columns import with_columns_once

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)


def _split_records(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield each record's bytes through the end of its content block, skipping lines between records."""
    for first_line in file:
        if first_line.startswith(b"WARC/"):
            header = first_line
            while (line := file.readline()).strip():
                header += line
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            yield header + line + file.read(int(length_match[1]) if length_match else 0)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per ``record``, with its source ``file``.

    Each file is streamed by a single task, so it need not fit in memory. Corrupt compressed data raises an error.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, file_path = resolve_filesystem(uri)
            with io.BufferedReader(filesystem.open_input_stream(file_path)) as file:
                records, buffered_bytes = [], 0
                for record in _split_records(file):
                    records.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.record_batch(
                            {"file": [uri] * len(records), "record": records}
                        )
                        records, buffered_bytes = [], 0
            if records:
                yield pa.record_batch({"file": [uri] * len(records), "record": records})

    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris = files.select(F.col("_metadata.file_path").alias("path"))
    return uris.mapInArrow(read_files, "file string, record binary")


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name``, or null if absent. ``name`` must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_message(df: DataFrame, message_col: str, prefix: str) -> DataFrame:
    """Split a message at its first blank line into ``<prefix>_line``, ``<prefix>_headers`` and ``<prefix>_body``."""

    def parse_header(line: Column) -> Column:
        key = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(key) + 2), F.lit(" \t"))
        return F.struct(F.trim(key).alias("name"), value.alias("value"))

    # The search operates on bytes, so binary bodies are safe. Some servers end lines with LF instead of CRLF.
    head = F.substring_index(
        F.substring_index(F.col(message_col).cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    df = with_columns_once(df, head=head)
    head_size = F.octet_length("head")
    unfolded = F.regexp_replace(
        F.replace(F.make_valid_utf8("head"), F.lit("\r")), r"\n[ \t]+", " "
    )
    body_start = head_size + F.when(
        F.substring(message_col, head_size + 2, F.lit(1)) == F.lit(b"\r"), 4
    ).otherwise(3)
    header_lines = F.filter(
        F.split(unfolded, "\n"), lambda line, index: (index > 0) & line.contains(":")
    )
    start_line = F.make_valid_utf8(F.substring_index("head", "\n", 1))
    df = with_columns_once(
        df,
        **{
            f"{prefix}_line": start_line,
            f"{prefix}_body": F.substr(message_col, body_start),
        },
    )
    return df.withColumn(
        f"{prefix}_headers", F.transform(header_lines, parse_header)
    ).drop("head", message_col)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column. Missing or malformed fields are null.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``date``, ``profile`` and ``is_whole`` (whether the content
    block is complete), plus ``status``, ``headers`` and ``payload`` for HTTP responses. Other columns are dropped.
    """

    def get_warc_field(name: str) -> Column:
        return F.get("values", (F.array_position("names", name) - 1).cast("int"))

    parsed = with_columns_once(
        _parse_message(records.select("record"), "record", "warc"),
        fields=F.col("warc_headers"),
    )
    names = F.transform("fields.name", lambda name: F.lower(name))
    parsed = with_columns_once(parsed, names=names, values=F.col("fields.value"))
    length_matches = (
        get_warc_field("content-length")
        .try_cast("bigint")
        .eqNullSafe(F.octet_length("warc_body"))
    )
    metadata_cols = {
        "record_id": get_warc_field("warc-record-id"),
        "record_type": F.lower(get_warc_field("warc-type")),
        "target_uri": F.btrim(get_warc_field("warc-target-uri"), F.lit("<>")),
        "date": F.try_to_timestamp(get_warc_field("warc-date")),
        "profile": F.btrim(get_warc_field("warc-profile"), F.lit("<>")),
        "is_whole": length_matches & get_warc_field("warc-truncated").isNull(),
    }
    parsed = _parse_message(
        with_columns_once(parsed, **metadata_cols), "warc_body", "http"
    )
    parsed = with_columns_once(
        parsed,
        status=extract_first_match(
            F.col("http_line"), r"\AHTTP/[0-9.]+ +([0-9]{3})\b"
        ).cast("int"),
    )
    headers, payload = (
        F.when(F.col("status").isNotNull(), F.col(name))
        for name in ("http_headers", "http_body")
    )
    return parsed.select(
        *metadata_cols, "status", headers.alias("headers"), payload.alias("payload")
    )
