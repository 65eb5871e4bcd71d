"""Batch jobs that run each operator over the full corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import (
    exact_dedup,
    importance,
    near_dedup,
    packing,
    piece_bpe,
    pii,
    toxicity,
    vector_search,
)
from lotline.llm.collocations import TOP_K_PER_LANGUAGE, find_collocations
from lotline.llm.corpus import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    assign_fold,
    read_documents,
    read_embeddings,
    read_labels,
    resolve_tokenizer_path,
)
from lotline.llm.joins import join_on_doc_id
from lotline.llm.language_model import fit_language_model, score_documents
from lotline.llm.passage_dedup import MIN_MATCH_BYTES, remove_repeated_passages
from lotline.llm.periodic_runs import find_periodic_runs, max_exponent_run
from lotline.llm.phrase_counts import MAX_WORDS, MIN_COUNT
from lotline.llm.pii_patterns import PATTERN_KINDS
from lotline.llm.revisits import resolve_revisits
from lotline.llm.warc import parse_records, read_warc


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into training sequences and return the position and checksum of each chunk."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        read_documents(spark, data_dir), tokenizer_path, capacity
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def quality_sample(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Importance-resample the documents, weighted by similarity to those labelled high quality.

    ``share`` is the sampling fraction. It defaults to the fraction of labelled documents that are high quality,
    or to 1.0 if there are no labels.
    """
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    if share is None:
        share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    high_quality_ids = labels.where(F.col("quality") == 1).select("doc_id")
    return importance.importance_resample(
        docs, join_on_doc_id(docs, high_quality_ids, "left_semi"), share
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the headers and payload of each not-modified revisit in a directory of WARC files."""
    return resolve_revisits(parse_records(read_warc(spark, data_dir)))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = vector_search.quantize(read_embeddings(spark, data_dir))
    return vector_search.top_inner_products(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), k
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and return the token count and digests of the ids and text."""
    model = piece_bpe.SentencePieceModel(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    round_trips = read_documents(spark, data_dir).select(
        "doc_id", piece_bpe.round_trip_text(model).alias("trip")
    )
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds and score all documents, alongside a unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(7) == 2
    model = fit_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs whose word 5-gram Jaccard similarity is >= 0.75."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def _listed(spans: str, fields: tuple[str, ...] = ("kind", "start", "end")) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a digest of the pattern matches, plus a list of all spans."""
    docs = read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id", pii.detect_pii(pii.fit_pii_model(docs)).alias("found")
    )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("found.certain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_listed("found.certain"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        _listed("found.spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five label folds and return each document's score and toxic spans."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir).where(~is_held_out)
    )
    return docs.select("doc_id", toxicity.toxicity(model).alias("judged")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "judged.score",
        (F.col("judged.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "judged.toxic_tokens",
        _listed("judged.spans", ("start", "end")).alias("spans"),
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    per_language: int = TOP_K_PER_LANGUAGE,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the frequent phrases with the highest association scores in each language."""
    return find_collocations(
        read_documents(spark, data_dir), per_language, min_count, max_words
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_MATCH_BYTES
) -> DataFrame:
    """Remove previously seen passages from each document and return removal counts and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, max-exponent run, and digests of its runs and collapsed text."""
    runs_df = docs.select("doc_id", find_periodic_runs().alias("found")).select(
        "doc_id", "found.*"
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("strongest", max_exponent_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and collapse periodic runs (consecutively repeated word sequences) in each document."""
    return summarize_periodic_runs(read_documents(spark, data_dir))
