"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources.tables import spread, table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), partitioned across the cores."""
    return spread(spark.read.parquet(table_path(data_dir, "documents")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: ``quality`` and ``toxic`` (each 0 or 1) for a subset of documents, keyed by ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``embeddings``: ``vec_id`` and the float array ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def assign_fold(num_folds: int) -> Column:
    """Return each document's zero-based fold. It depends only on ``doc_id``, so it is stable across runs."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(tokenizer_dir, name)
