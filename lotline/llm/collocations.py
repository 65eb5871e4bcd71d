"""Collocation extraction: find frequent phrases whose parts rarely occur separately.

Each two-way split of a phrase is scored with the Dice coefficient, scaled by 1,000,000, and the phrase gets the
minimum score. Every subphrase of a frequent phrase is also frequent, so the output of ``count_frequent_phrases``
contains all the required counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.phrase_counts import (
    MAX_WORDS,
    MIN_COUNT,
    SHARD_BYTES,
    count_frequent_phrases,
)
from lotline.operators.skew import (
    join_large,
    join_lookup,
    join_small_lookup,
    top_n_per_key,
)
from lotline.session import materialize_as_table, session_setting

TOP_K_PER_LANGUAGE = 2_000
SUBSUMPTION_PERCENT = 80

_PHRASE_KEY = ["lang", "phrase"]


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def _explode_phrase_splits(counts: DataFrame) -> DataFrame:
    """Return two rows per split of each phrase, one for the left part and one for the right.

    ``phrase`` holds the part, ``whole`` the original phrase, and ``a`` the original phrase's count.
    """
    word_count = F.size(F.split("phrase", " "))
    phrases = counts.select(
        "lang",
        F.col("phrase").alias("whole"),
        F.col("count").alias("a"),
        word_count.alias("words"),
    )
    splits = phrases.where("words > 1").withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    parts = [
        F.expr(f"substring_index(whole, ' ', {count})")
        for count in ("cut", "cut - words")
    ]
    return splits.select(
        "lang",
        "whole",
        "a",
        "cut",
        F.posexplode(F.array(*parts)).alias("side", "phrase"),
    )


def score_phrases(
    counts: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score each multi-word phrase in ``counts``, the output of ``count_frequent_phrases``.

    Returns the phrase count ``a``, the left and right counts ``l`` and ``r`` of its lowest-scoring split, and the
    ``score``. Ties go to the leftmost split. A phrase is dropped if a single longer phrase accounts for at least
    ``subsumption_percent`` percent of its occurrences.
    """
    splits = _explode_phrase_splits(counts)
    side_counts = [
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    ]
    split_counts = (
        join_lookup(splits, counts.hint("merge"), _PHRASE_KEY)
        .groupBy("lang", "whole", "a", "cut")
        .agg(*side_counts)
    )
    score = F.call_function(
        "div", 2_000_000 * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    ).alias("score")
    by_phrase = split_counts.groupBy("lang", F.col("whole").alias("phrase"), "a")
    min_splits = by_phrase.agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))

    superphrase_counts = splits.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("longer"))
    not_subsumed = F.col("longer").isNull() | (
        100 * _as_decimal("longer") < subsumption_percent * _as_decimal("a")
    )
    retained = join_large(min_splits, superphrase_counts, _PHRASE_KEY, "left").where(
        not_subsumed
    )
    return retained.select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score")


def find_collocations(
    docs: DataFrame,
    per_language: int = TOP_K_PER_LANGUAGE,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each language's top phrases from ``score_phrases``, with their ``rank`` and its total word count ``n``.

    Ties are broken by descending frequency, then by byte order. A null ``lang`` is treated as ``und`` and a null text
    as empty. Texts are never truncated, and duplicate rows are each counted. Empty input gives an empty result, and
    other columns are ignored.
    """
    counts = count_frequent_phrases(docs, min_count, max_words, shard_bytes)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Spark only applies the per-task top-k limit before shuffling by language if k is within this threshold.
    with session_setting(
        docs.sparkSession,
        "spark.sql.optimizer.windowGroupLimitThreshold",
        str(per_language),
    ):
        top_phrases = materialize_as_table(
            top_n_per_key(
                score_phrases(counts, subsumption_percent),
                ["lang"],
                order,
                per_language,
            )
        )
    word_totals = counts.where(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    rank = F.col("position").cast("bigint").alias("rank")
    return join_small_lookup(top_phrases, word_totals, ["lang"]).select(
        "lang", rank, "phrase", "a", "l", "r", "n", "score"
    )
