"""Read raw listings from JSON Lines: one object per line, with the seven raw columns as keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.columns import with_columns_once
from lotline.schemas import RAW_COLUMNS
from lotline.sources.small_files import extract_crawl_id, read_text_files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:\s]++'
# If a line does not match, every raw column is a string or null, even if its key contains escape sequences.
_NON_STRING_VALUE_PATTERN = (
    rf'"(?:{"|".join(RAW_COLUMNS)}|[A-Za-z]*+\\[\\\w]*+)"\s*+:\s*+[^"n]'
)


def _find_top_level_members(tokens: Column) -> Column:
    """Return the ``name`` of each top-level raw column, with its value's ``first`` token position and token ``count``.

    Folds over the tokens while tracking nesting depth. A member ends at a comma or closing brace at depth 1.
    """

    def build_state(
        depth: Column, index: Column, key_index: Column, members: Column
    ) -> Column:
        return F.struct(
            depth.alias("depth"),
            index.alias("seen"),
            key_index.alias("key"),
            members.alias("members"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth, index, key_index, members = (
            acc[field] for field in ("depth", "seen", "key", "members")
        )
        ends_member = (depth == 1) & token.isin(",", "}")
        name = F.try_parse_json(F.get(tokens, key_index)).cast("string")
        member = F.struct(
            name.alias("name"),
            (key_index + 3).alias("first"),
            (index - key_index - 2).alias("count"),
        )
        return build_state(
            depth
            + F.when(token.isin("{", "["), 1)
            .when(token.isin("}", "]"), -1)
            .otherwise(0),
            index + 1,
            F.when(ends_member, index + 1).otherwise(key_index),
            F.when(
                ends_member & name.isin(*RAW_COLUMNS),
                F.concat(members, F.array(member)),
            ).otherwise(members),
        )

    empty_members = F.array().cast(
        "array<struct<name: string, first: int, count: int>>"
    )
    return F.aggregate(
        tokens, build_state(F.lit(0), F.lit(0), F.lit(1), empty_members), consume_token
    )["members"]


def _extract_raw_value(tokens: Column, members: Column, name: str) -> Column:
    """Return the source text of a key's last value, without whitespace between tokens; null for strings and nulls."""
    member = F.try_element_at(
        F.filter(members, lambda member: member["name"] == name), F.lit(-1)
    )
    text = F.array_join(F.slice(tokens, member["first"], member["count"]), "")
    return F.when(
        ~F.left(F.element_at(tokens, member["first"]), F.lit(1)).isin('"', "n"), text
    ).alias(name)


def _with_raw_values(records: DataFrame) -> DataFrame:
    """Add ``_written``, the source text of non-string raw columns. Spark would render 12345678.90 as 1.23456789E7."""
    has_non_string = F.col("_record").isNotNull() & F.col("payload").rlike(
        _NON_STRING_VALUE_PATTERN
    )
    records = with_columns_once(
        records,
        _tokens=F.when(
            has_non_string, F.regexp_extract_all("payload", F.lit(_TOKEN_PATTERN), 0)
        ),
    )
    tokens = F.col("_tokens")

    def extract_values(members: Column) -> Column:
        return F.struct(
            *(_extract_raw_value(tokens, members, name) for name in RAW_COLUMNS)
        )

    raw_values = F.get(
        F.transform(F.array(_find_top_level_members(tokens)), extract_values), 0
    )
    return with_columns_once(records, _written=F.when(tokens.isNotNull(), raw_values))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``payload`` into the raw listing columns and ``is_readable``: whether it is exactly one JSON object.

    Spark's parser ignores anything after the first value. Each line is therefore wrapped in an array with a trailing
    sentinel, and is valid only if that is the second element. The sentinel is the line's hash, which it cannot contain.
    Invalid lines yield null columns. Only top-level keys are read, and the last duplicate key wins. Strings are
    returned unchanged, and other values as their JSON text.
    """
    item_schema = ", ".join(f"{name}: string" for name in (*RAW_COLUMNS, _END_SENTINEL))
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["),
        "payload",
        F.lit(f', {{"{_END_SENTINEL}": "'),
        sentinel,
        F.lit('"}]'),
    )
    parsed = with_columns_once(
        records,
        _pair=F.from_json(
            wrapped, f"array<struct<{item_schema}>>", _STRICT_JSON_OPTIONS
        ),
    )
    parsed = with_columns_once(
        parsed,
        _record=F.when(F.get("_pair", 1)[_END_SENTINEL] == sentinel, F.get("_pair", 0)),
    )
    values = [
        F.coalesce(f"_written.{name}", f"_record.{name}").alias(name)
        for name in RAW_COLUMNS
    ]
    is_readable = F.col("_record").isNotNull().alias("is_readable")
    return _with_raw_values(parsed).select(*records.columns, *values, is_readable)


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse each non-blank line of a file or directory, keeping its raw ``payload`` and source ``file``.

    ``crawl_id`` is null unless the file is under ``crawl_id=<id>/``.
    """
    lines = read_text_files(spark, path).where(F.btrim("value", F.lit(" \t")) != "")
    file_path = F.col("_metadata.file_path")
    return parse_records(
        lines.select(
            extract_crawl_id(file_path),
            file_path.alias("file"),
            F.col("value").alias("payload"),
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listings from the valid lines of ``read_record_lines``. Missing keys become null."""
    return read_record_lines(spark, path).where("is_readable").select(*RAW_COLUMNS)
