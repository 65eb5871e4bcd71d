"""Fuzzy-match city names that are not on the search form to known cities."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.sightings import complete_cards
from lotline.operators.skew import join_small_lookup
from lotline.session import materialize

MAX_DISTANCE = 2


def _normalize_name(name: Column) -> Column:
    """Lowercase the name and strip accents. Uses a UDF because Spark has no Unicode decomposition function."""

    def strip_accents(names: pa.Array) -> pa.Array:
        decomposed = (unicodedata.normalize("NFD", text) for text in names.to_pylist())
        stripped = [
            "".join(char for char in text if unicodedata.category(char)[0] != "M")
            for text in decomposed
        ]
        return pa.array(stripped, pa.string())

    return F.lower(F.arrow_udf(strip_accents, "string")(name))


def _deletion_variants(word: Column) -> Column:
    """Return the word and every variant produced by deleting up to ``MAX_DISTANCE`` characters."""

    def single_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.char_length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array(word)
    for _ in range(MAX_DISTANCE):
        variants = F.array_distinct(F.flatten(F.transform(variants, single_deletions)))
    return variants


def match_unknown_cities(cards: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each unknown city with its card count and closest known city, ignoring case and accents.

    Names within edit distance two share a variant with up to two characters deleted. Using these variants as
    the join key finds all candidates without a cross join; Levenshtein distance then selects the best match.
    """
    unmatched = join_small_lookup(
        complete_cards(cards, "city", "card_id").dropna(), areas, ["city"], "left_anti"
    )
    unknown = unmatched.groupBy("city").agg(F.count_distinct("card_id").alias("cards"))
    known = materialize(
        areas.select(
            F.col("city").alias("matched_city"),
            _normalize_name(F.col("city")).alias("known"),
        )
    )

    max_length = known.agg(F.max(F.char_length("known"))).scalar()
    variants = F.when(
        F.char_length("folded") <= max_length + MAX_DISTANCE,
        _deletion_variants(F.col("folded")),
    )
    candidates = (
        unknown.withColumn("folded", _normalize_name(F.col("city")))
        .withColumn("forms", variants)
        .withColumn("form", F.explode_outer("forms"))
        .join(
            known.withColumn("form", F.explode(_deletion_variants(F.col("known")))),
            "form",
            "left",
        )
        .withColumn("distance", F.levenshtein("folded", "known"))
    )
    best_match = F.min(
        F.when(F.col("distance") <= MAX_DISTANCE, F.struct("distance", "matched_city"))
    )
    matched = candidates.groupBy("city", "cards").agg(best_match.alias("nearest"))
    return matched.select("city", "cards", "nearest.matched_city", "nearest.distance")
