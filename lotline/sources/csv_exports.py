"""Parse tables in which each row holds an entire CSV file with its own header.

A crawl saves a few dozen records per file, in one of three layouts and in any column order. Spark's
CSV source applies one header to all files and cannot distinguish a short record from empty fields, so
files are split into records and fields with regular expressions, in the JVM and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.rooms import fill_room_counts
from lotline.functions.text import empty_to_null, extract_first_match, strip_text
from lotline.operators.columns import with_columns_once
from lotline.schemas import COUNT_COLUMNS, LISTING_COLUMNS
from lotline.sources.small_files import extract_crawl_id, read_whole_files

INDEXED = "indexed"
CLEANED = "cleaned"
RAW = "raw"

# RFC 4180. Possessive quantifiers avoid a backtracking stack on long values.
_QUOTED_PART_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+'
_FIELD_PATTERN = rf"{_QUOTED_PART_PATTERN}[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each small CSV file under ``path`` as one ``csv_exports`` row, plus its ``file_name``.

    ``export_id`` is a hash of the file path. ``crawl_id`` is null unless the file is under ``crawl_id=<id>/``.
    """
    files = read_whole_files(spark, path, "*.csv")
    return files.select(
        F.xxhash64("_metadata.file_path").alias("export_id"),
        extract_crawl_id(F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("content"),
        "_metadata.file_name",
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_PART_PATTERN}[^,]*+)"), 1
    )


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    quoted, trailing = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unescaped = F.replace(quoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).otherwise(field)


def _parse_header(text: Column) -> Column:
    return F.transform(
        split_fields(F.regexp_extract(text, _RECORD_PATTERN, 0)), unquote
    )


def get_column_positions(header: Column) -> dict[str, Column]:
    """Return the header's ``width`` and, as ``places``, each listing column's 1-based position (0 if missing)."""
    positions = F.struct(
        *(
            F.array_position(header, name).cast("int").alias(name)
            for name in LISTING_COLUMNS
        )
    )
    return {"width": F.size(header), "places": positions}


def build_listing_columns(get_field: Callable[[Column], Column]) -> list[Column]:
    """Build the eleven listing columns from ``places``. Empty values, missing columns and invalid counts are null."""
    values = {
        name: empty_to_null(get_field(F.col("places")[name] - 1))
        for name in LISTING_COLUMNS
    }
    values |= {
        name: extract_first_match(values[name], _INTEGER_PATTERN).try_cast("int")
        for name in COUNT_COLUMNS
    }
    return [value.alias(name) for name, value in values.items()]


def split_exports(exports: DataFrame, *layouts: str) -> DataFrame:
    """Explode files into one row per record, optionally keeping only files in the given ``layouts``.

    ``content`` is replaced by ``layout``, ``record_no``, the eleven listing columns resolved by name,
    and ``misfit``: the raw text of a record whose field count differs from its header's, otherwise null.
    Only empty fields and columns missing from the file are read as null.
    """
    content = F.ltrim(F.col("content"), F.lit(_BYTE_ORDER_MARK))
    files = with_columns_once(
        exports.withColumn("content", content), header=_parse_header(F.col("content"))
    )
    files = files.withColumn("layout", _detect_layout(F.col("header")))
    if layouts:
        files = files.where(F.col("layout").isin(*layouts))

    exploded = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    records = (
        files.withColumns(get_column_positions(F.col("header")))
        .select("*", exploded)
        .where(F.col("record_no") > 0)
    )
    records = with_columns_once(records, fields=split_fields(F.col("record")))
    values = build_listing_columns(lambda index: unquote(F.get("fields", index)))
    malformed = F.when(F.size("fields") != F.col("width"), F.col("record"))
    return records.select(
        *exports.drop("content").columns,
        "layout",
        "record_no",
        *values,
        malformed.alias("misfit"),
    )


def _detect_layout(header: Column) -> Column:
    return (
        F.when(F.get(header, 0) == "", INDEXED)
        .when(F.array_contains(header, "City"), CLEANED)
        .otherwise(RAW)
    )


def filter_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count matches their header."""
    return records.where(F.col("misfit").isNull()).drop("record_no", "misfit")


def misfit_records(records: DataFrame) -> DataFrame:
    """Return the malformed records as raw text, with their position in the file."""
    return records.where(F.col("misfit").isNotNull()).select(
        "export_id", "record_no", F.col("misfit").alias("record")
    )


def conform_legacy(listings: DataFrame) -> DataFrame:
    """Conform indexed-layout listings to the current layout: fill unknown counts with 0 and trim location names."""
    counts = {name: fill_room_counts(F.col(name)) for name in COUNT_COLUMNS}
    locations = {name: strip_text(F.col(name)) for name in ("Neighborhood", "City")}
    return listings.withColumns(counts | locations)
