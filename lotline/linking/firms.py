"""Canonicalization of misspelled firm names taken from broker logos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.graphs import connected_components_by_key
from lotline.operators.sightings import complete_cards
from lotline.operators.skew import join_lookup
from lotline.session import materialize

# In shorter names, a one-character difference is more likely a different firm than a misspelling.
MIN_FUZZY_MATCH_LENGTH = 8


def broker_spelling_groups(cards: DataFrame) -> DataFrame:
    """Map each spelling to its ``canonical_firm``, the most frequent spelling reachable through single edits."""
    firms = complete_cards(cards, "firm", "card_id").dropna().groupBy("firm")
    firms = materialize(firms.agg(F.count_distinct("card_id").alias("cards")))
    components = connected_components_by_key(
        _build_wildcard_keys(firms), ["head", "tail"]
    ).withColumnRenamed("node", "firm")
    members = materialize(
        firms.join(components, "firm", "left").withColumn(
            "root", F.coalesce("root", "firm")
        )
    )
    groups = members.groupBy("root").agg(
        F.min_by("firm", F.struct(-F.col("cards"), "firm")).alias("canonical_firm"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(members, groups, ["root"]).drop("root")


def _build_wildcard_keys(firms: DataFrame) -> DataFrame:
    """Generate every split of a name into a ``head`` and a ``tail`` around a gap of zero or one characters.

    Two names share a key if and only if their edit distance is 1, which avoids pairwise comparisons.
    """
    firm, position = F.col("firm"), F.col("place")
    prefix = F.left(firm, position)
    suffix = F.substr(firm, position + F.col("gap") + 1)
    return (
        firms.where(F.char_length(firm) >= MIN_FUZZY_MATCH_LENGTH)
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.char_length(firm) - F.col("gap")))
        )
        .select(firm.alias("node"), prefix.alias("head"), suffix.alias("tail"))
    )
