"""Validation and profiling of card text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.brokers import FIRM_NAME_SEPARATOR, clean_broker
from lotline.functions.links import is_multi_seller
from lotline.functions.prices import parse_price, price_status
from lotline.functions.rooms import bathrooms_of, bedrooms_of
from lotline.functions.text import extract_first_match, strip_text
from lotline.operators.listings import is_complete
from lotline.schemas import CARD_FIELDS, REQUIRED_FIELDS

# Case-insensitive patterns for each part of the rooms text. Groups: lower-bound marker, count, half bathroom.
BEDROOM_PATTERN = r"(?iU)(>=)?([0-9]+)\s+cuartos"
BATHROOM_PATTERN = r"(?iU)(>=)?([0-9]+)(\.5|\s1/2)?\s+baños"
MAX_ROOMS = 99

LICENSE_RESIDUE_PATTERN = r"(?i)(?<!\p{L})lic\."
HYPHENATED_NAME_PATTERN = r"\A[^-]*\p{L}-\p{L}"


def validate_prices(cards: DataFrame, strict: bool = False) -> DataFrame:
    """Return each card's parsed ``amount`` and price ``status``. With ``strict``, an invalid price fails the job."""
    prices = cards.select("card_id", "price").distinct()
    return prices.withColumns(
        {
            "amount": parse_price(F.col("price"), strict),
            "status": price_status(F.col("price")),
        }
    )


def rejected_cards(cards: DataFrame) -> DataFrame:
    """Return the deduplicated incomplete cards with all their columns, plus ``missing_fields``."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    return (
        cards.where(~is_complete())
        .distinct()
        .withColumn("missing_fields", missing_fields)
    )


def _parse_room_count(pattern: str) -> Column:
    count = extract_first_match(F.col("rooms"), pattern, 2).try_cast("int")
    return F.when(count <= MAX_ROOMS, count)


def _is_lower_bound(pattern: str, count: Column) -> Column:
    return (
        count.isNotNull() & extract_first_match(F.col("rooms"), pattern, 1).isNotNull()
    )


def recover_room_counts(cards: DataFrame) -> DataFrame:
    """Parse bedrooms and bathrooms independently, supporting half bathrooms and lower bounds such as ``>=6``.

    ``recovered`` flags cards with a parsed count for which the all-or-nothing cleaning rule returns 0 and 0.
    """
    rooms = F.col("rooms")
    bedrooms = F.col("bedrooms")
    bathrooms = F.col("bathrooms")
    half_bath = F.when(
        extract_first_match(rooms, BATHROOM_PATTERN, 3).isNotNull(), 0.5
    ).otherwise(0.0)
    counts = {
        "bedrooms": _parse_room_count(BEDROOM_PATTERN),
        "bathrooms": _parse_room_count(BATHROOM_PATTERN) + half_bath,
    }
    is_lower_bound = _is_lower_bound(BEDROOM_PATTERN, bedrooms) | _is_lower_bound(
        BATHROOM_PATTERN, bathrooms
    )
    is_zeroed = (bedrooms_of(rooms) == 0) & (bathrooms_of(rooms) == 0)
    flags = {
        "is_lower_bound": is_lower_bound,
        "recovered": (bedrooms.isNotNull() | bathrooms.isNotNull()) & is_zeroed,
    }
    return (
        cards.select("card_id", "rooms")
        .distinct()
        .withColumns(counts)
        .withColumns(flags)
        .drop("rooms")
    )


def card_field_profile(cards: DataFrame) -> DataFrame:
    """Profile each text field: null, empty, padded and distinct counts, maximum length and most frequent value.

    Values are pre-aggregated, so each distinct value is evaluated once regardless of its frequency.
    """
    value, row_count = F.col("value"), F.col("rows")
    value_counts = (
        cards.unpivot([], list(CARD_FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Zero-count placeholder rows keep every field in the profile when the input is empty.
    placeholders = cards.sparkSession.range(1).select(
        F.explode(F.lit(list(CARD_FIELDS))), F.lit(None), F.lit(0)
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, row_count).otherwise(0)

    return (
        value_counts.union(placeholders)
        .withColumnRenamed("count", "rows")
        .groupBy("field")
        .agg(
            F.sum(row_count_if(value.isNull())).alias("nulls"),
            F.sum(row_count_if(value == "")).alias("empties"),
            F.sum(row_count_if(value != strip_text(value))).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(F.char_length(value)).alias("max_chars"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_rows"),
        )
    )


def broker_cleaning_audit(cards: DataFrame) -> DataFrame:
    """Return the raw firm names from logo alt text that are cleaned incorrectly, with their card counts.

    ``problem`` is ``license_left`` if part of a license number remains in the name, as with ``Lic. 77``,
    or else ``cut_in_name`` if the name is truncated at a hyphen between letters, as with ``Ruiz-Vega``.
    """
    raw_name = F.col("written")
    cleaned_name = F.col("cleaned")
    problem = F.when(cleaned_name.rlike(LICENSE_RESIDUE_PATTERN), "license_left").when(
        raw_name.rlike(HYPHENATED_NAME_PATTERN), "cut_in_name"
    )
    return (
        cards.where(
            is_complete()
            & F.col("broker_alt").contains(FIRM_NAME_SEPARATOR)
            & ~is_multi_seller(F.col("link"))
        )
        .groupBy(
            F.substring_index("broker_alt", FIRM_NAME_SEPARATOR, -1).alias("written")
        )
        .agg(F.count_distinct("card_id").alias("cards"))
        .withColumn("cleaned", clean_broker(raw_name))
        .select(raw_name, cleaned_name, problem.alias("problem"), "cards")
        .dropna(subset="problem")
    )
