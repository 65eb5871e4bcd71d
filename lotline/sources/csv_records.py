"""Read CSV files of any size in parallel, including those with newlines in quoted fields.

Spark's CSV source reads a multiline file in a single task, because a split cannot tell whether it starts in quotes.
This reader scans the files once, as lines, with one task per split:

1. Each split numbers its records twice: assuming it starts outside quotes, and inside (``quote_scan``).
2. A prefix scan over one summary row per split resolves the actual start state and the number of preceding records.
3. Each line is then assigned to its record. Only the lines of multiline records are shuffled, to be concatenated.

Quoting follows RFC 4180, except that a quote within an unquoted field is a literal. Records end in LF or CRLF,
and blank lines between them are skipped. The result does not depend on split boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.columns import with_columns_once
from lotline.operators.skew import join_narrow
from lotline.schemas import LISTING_COLUMNS
from lotline.session import limit_python_batch_size, materialize_as_table
from lotline.sources import quote_scan
from lotline.sources.csv_exports import (
    get_column_positions,
    build_listing_columns,
    split_fields,
    unquote,
)
from lotline.sources.folders import InvalidInputError, resolve_published_path
from lotline.sources.small_files import read_text_files

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(quote_scan)

# An unclosed quote would turn the rest of the file into one record. Reject quoted fields that exceed this size.
MAX_RECORD_BYTES = 256 << 20

# Spark's CSV parser handles strictly quoted lines within these limits. Other records fall back to slower regexes.
_FAST_PATH_MAX_BYTES = 16_384
_FAST_PATH_MAX_COLUMNS = 100


class CsvFiles(NamedTuple):
    """Metadata for the non-empty ``files``, and the ``records`` of the readable ones.

    Each file has its ``header``, its ``records`` count, and a ``problem`` message if it cannot be read.
    Each record has its ``file``, a 0-based ``row_no``, and the eleven listing columns, which are null if missing
    from the header. If its field count differs from the header's, ``misfit`` holds its raw text.
    """

    files: DataFrame
    records: DataFrame

    def refuse_problems(self) -> CsvFiles:
        """Raise ``InvalidInputError`` for the first unreadable file, if any."""
        for file, error in (
            self.files.dropna(subset="problem")
            .select("file", "problem")
            .orderBy("file")
            .take(1)
        ):
            raise InvalidInputError(f"{file}: {error}.")
        return self


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ``file``, split ``offset`` and quote states. ``split`` is unique across files."""
    limit_python_batch_size(spark)
    lines = read_text_files(spark, path, lineSep="\n")
    location = {
        "file": F.col("_metadata.file_path"),
        "offset": F.col("_metadata.file_block_start"),
    }
    line = F.struct(
        F.xxhash64(*location.values()).alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    scan_udf = F.arrow_udf(
        quote_scan.scan_lines, quote_scan.SCAN_RESULT_SCHEMA
    ).asNondeterministic()
    scanned = lines.withColumns(location | {"scan": scan_udf(line)}).select(
        *location, "scan.*", F.col("value").alias("text")
    )
    split_id = F.monotonically_increasing_id() - F.col("line_no")
    return scanned.withColumns({"split": split_id, "bytes": F.octet_length("text") + 1})


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts in quotes (``starts_open``), and how many records begin in and before it."""
    aggregates = [F.sum("bytes").alias("bytes")]
    for start_state in quote_scan.START_STATES:
        aggregates.append(
            F.max(f"{start_state}.records").alias(f"records_{start_state}")
        )
        aggregates.append(
            F.max_by(f"{start_state}.is_open", "line_no")
            .cast("int")
            .alias(f"open_{start_state}")
        )
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def over_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_splits), F.lit(0))

    # Like a line, a split either preserves the quote state, toggles it, or resets it to a fixed value.
    opens = F.col("open_if_outside")
    stays_open = F.col("open_if_inside")
    toggles = F.col("swaps")
    last_reset = F.last(F.when(opens == stays_open, opens + toggles), ignorenulls=True)
    record_count = F.when(F.col("starts_open"), F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )
    return (
        lines.groupBy("file", "offset", "split")
        .agg(*aggregates)
        .withColumn("swaps", over_preceding(F.sum((opens > stays_open).cast("int"))))
        .withColumn("starts_open", (over_preceding(last_reset) + toggles) % 2 == 1)
        .withColumn("records", record_count)
        .select(
            "file",
            "split",
            "bytes",
            "starts_open",
            "records",
            over_preceding(F.sum("records")).alias("records_before"),
        )
    )


def _check_unclosed_quotes(splits: DataFrame, max_record_bytes: int) -> None:
    splits_by_record = splits.where("starts_open AND records = 0").groupBy(
        "file", "records_before"
    )
    record_sizes = splits_by_record.agg(F.sum("bytes").alias("bytes"))
    for file, records_before, _ in record_sizes.where(
        F.col("bytes") > max_record_bytes
    ).take(1):
        raise InvalidInputError(
            f"{file}: a quote in record {records_before - 1} is not closed within {max_record_bytes} bytes."
        )


def _assemble_records(
    lines: DataFrame, splits: DataFrame, *file_columns: str
) -> DataFrame:
    """Build each ``record`` and its ``row_no`` (-1 for the header). ``file_columns`` must be constant per file."""
    state = F.when(F.col("starts_open"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    numbered = join_narrow(
        lines,
        splits.select("split", "starts_open", "records_before", *file_columns),
        ["split"],
    )
    numbered = numbered.withColumn(
        "row_no", F.col("records_before") + state["records"] - 2
    )
    keys = ("file", "row_no", *file_columns)
    single_line = numbered.where(
        ~state["is_piece"] & ~F.col("text").isin("", "\r")
    ).select(*keys, "text", "strict_fields")
    fragments = F.sort_array(F.collect_list(F.struct("offset", "line_no", "text")))[
        "text"
    ]
    multiline = (
        numbered.where(state["is_piece"])
        .groupBy(*keys)
        .agg(F.array_join(fragments, "\n"), F.lit(0))
    )
    text = F.col("text")
    record = F.when(
        text.endswith("\r"), F.left(text, F.char_length(text) - 1)
    ).otherwise(text)
    return single_line.union(multiline).select(
        *keys, record.alias("record"), "strict_fields"
    )


def _parse_csv_records(records: DataFrame, max_width: int) -> DataFrame:
    """Parse the listing columns and ``misfit``. Computing ``misfit`` skips records known to match the header width."""
    names = [f"field_{index}" for index in range(max_width)]
    record = F.col("record")
    width = F.col("width")
    width_matches = F.col("strict_fields") == width
    # Spark's parser would end a record at U+FFFF. It also needs a single schema, so narrower records are padded.
    use_fast_path = (
        width_matches
        & (width <= max_width)
        & (F.octet_length(record) < _FAST_PATH_MAX_BYTES)
        & ~record.contains("\uffff")
    )
    padded = F.when(
        use_fast_path, F.concat(record, F.repeat(F.lit(","), max_width - width))
    )
    parsed = F.from_csv(
        padded, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    fields = F.when(
        F.col("plain").isNotNull(), F.array(*(f"plain.{name}" for name in names))
    )
    fields = fields.otherwise(F.transform(split_fields(record), unquote))
    values = build_listing_columns(lambda index: F.get("fields", index))
    malformed = F.when(
        ~width_matches & (F.size(split_fields(record)) != width), record
    ).alias("misfit")
    return with_columns_once(
        with_columns_once(records, plain=parsed), fields=fields
    ).select("file", "row_no", *values, malformed)


def _get_header_error(required: Sequence[str]) -> Column:
    missing = F.array_except(
        F.array(*map(F.lit, required)).cast("array<string>"), "header"
    )
    return (
        F.when(
            F.col("record").rlike(r"\r(?!\n)"),
            "its lines end in a carriage return alone",
        )
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("its header lacks "), F.array_join(missing, " and ")),
        )
        .when(
            ~F.arrays_overlap("header", F.lit(list(LISTING_COLUMNS))),
            "its header names no listing column",
        )
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvFiles:
    """Read a UTF-8 listings file or directory. Each file uses its own header, which must include ``required``.

    The lines are materialized once in the shared directory, so later steps neither reread the files nor depend on
    a second scan producing the same splits.
    """
    lines = materialize_as_table(
        _scan_lines(spark, resolve_published_path(spark, path))
    )
    splits = materialize_as_table(_resolve_split_states(lines))
    _check_unclosed_quotes(splits, max_record_bytes)

    header_candidates = lines.where("if_outside.records = 1 OR if_inside.records = 0")
    headers = _assemble_records(
        header_candidates, splits.where("records_before < 2")
    ).where("row_no = -1")
    headers = headers.withColumn(
        "header", F.transform(split_fields(F.col("record")), unquote)
    )
    record_counts = splits.groupBy("file").agg((F.sum("records") - 1).alias("records"))
    files = headers.join(record_counts, "file").select(
        "file", "header", "records", _get_header_error(required).alias("problem")
    )
    files = materialize_as_table(files)

    valid_files = files.where(F.col("problem").isNull()).withColumns(
        get_column_positions(F.col("header"))
    )
    valid_splits = splits.join(valid_files.select("file", "width", "places"), "file")
    records = _assemble_records(lines, valid_splits, "width", "places").where(
        "row_no >= 0"
    )
    max_width = (
        valid_files.where(F.col("width") <= _FAST_PATH_MAX_COLUMNS)
        .agg(F.max("width"))
        .first()[0]
        or 1
    )
    return CsvFiles(files, _parse_csv_records(records, max_width))
