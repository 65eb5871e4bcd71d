"""Training data pipeline: filter toxic documents, deduplicate, mask PII, and pack tokens into sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Null text is treated as empty, long text is never truncated,
and empty input yields empty output. See the operators' docstrings for details.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import cli
from lotline.llm import exact_dedup, near_dedup, packing, pii, toxicity
from lotline.llm.corpus import (
    BYTE_BPE_FILE,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from lotline.session import run_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicate rows get the same outcome."""
    model = toxicity.fit_toxicity(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return docs.where(toxicity.toxicity(model)["score"] < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = docs.withColumn("text", pii.masked(pii.fit_pii_model(docs)))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows. Each output chunk has its token ``ids``, their checksum, and its position."""
    chunks = packing.tokenize_and_split(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
    return packing.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents. Each stage's output is kept as Parquet until the next is written."""
    return run_stages(
        read_documents(spark, sf_dir),
        (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES),
    )


if __name__ == "__main__":
    cli.main(jobs={"run": run})
