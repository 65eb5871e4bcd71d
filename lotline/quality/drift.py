"""Detect drift in the site's markup, which causes extraction to skip cards silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.extract import read_result_pages
from lotline.operators.listings import count_complete
from lotline.operators.sightings import derived_column
from lotline.schemas import CAPTURE_ORDER, REQUIRED_FIELDS


def _count_cards_missing(field: str) -> Column:
    return F.array_size(F.filter("cards", lambda card: card[field].isNull()))


def layout_drift_by_day(captures: DataFrame) -> DataFrame:
    """Compute daily extraction metrics. A day is flagged ``drifted`` if most captures have no complete card.

    ``worst_field`` is the required field missing most often that day, which hints at what changed.
    """
    pages = read_result_pages(captures.select(*CAPTURE_ORDER, "url", "html"), "cards")
    per_capture = pages.select(
        "capture_id",
        derived_column("capture_date"),
        F.coalesce(F.array_size("cards"), F.lit(0)).alias("cards"),
        count_complete(F.col("cards")).alias("complete_cards"),
        *(_count_cards_missing(name).alias(name) for name in REQUIRED_FIELDS),
    )
    null_counts = F.array(*map(F.sum, REQUIRED_FIELDS))
    worst_field = F.element_at(
        F.lit(list(REQUIRED_FIELDS)),
        F.array_position(null_counts, F.array_max(null_counts)).cast("int"),
    )
    return (
        per_capture.distinct()
        .groupBy("capture_date")
        .agg(
            F.count("*").alias("captures"),
            F.count_if(F.col("complete_cards") == 0).alias("barren_captures"),
            F.sum("cards").alias("cards"),
            F.sum("complete_cards").alias("complete_cards"),
            F.when(F.array_max(null_counts) > 0, worst_field).alias("worst_field"),
        )
        .withColumn("drifted", 2 * F.col("barren_captures") > F.col("captures"))
    )
