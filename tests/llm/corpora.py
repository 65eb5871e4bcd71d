"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import zlib
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame, write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "group_size",
    "keep_id",
    "score",
    "length",
    "key",
    "shard",
    "position",
    "odd.name",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éa",
    "éa",
    "no break space \x00 nul",
    "  two  spaces ▁ and 😀 中文 <|endoftext|> <s>\n",
    "a b c d",
    "a b c d e",
    "A  b\tc d e",
    "again " * 3000,
    "x" * 20_000,
    generate_text(1, 5000),
    None,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def _make_document_rows(rows: list[tuple]) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in rows
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, leaving ``lang`` and ``source`` null."""
    return frame(spark, SCHEMAS["documents"], _make_document_rows(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    folder: Path,
    rows: list[tuple],
    labels: list[dict] = (),
    embeddings: list[dict] = (),
) -> str:
    for (name, schema), table_rows in zip(
        SCHEMAS.items(), (_make_document_rows(rows), labels, embeddings)
    ):
        write_table(folder / f"{name}.parquet", schema, list(table_rows))
    return str(folder)


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
