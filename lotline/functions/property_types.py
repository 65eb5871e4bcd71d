"""Normalize property types, which the site displays with a leading comma: ``, Casa``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import empty_to_null, strip_text, remove_substrings

# The comma that separates the type from the price on a card.
LEADING_COMMA_PATTERN = r"(?U)^,\s*"
REPOSSESSED_MARKER = "Repo"


def clean_type(listing_type: Column) -> Column:
    """Remove a leading comma and any whitespace after it. No other trimming is applied."""
    return F.regexp_replace(listing_type, LEADING_COMMA_PATTERN, "")


def base_type_of(type_1: Column) -> Column:
    """Return the normalized property type for grouping, or null if it is missing."""
    return empty_to_null(strip_text(remove_substrings(type_1, ",")))


def is_repossessed(type_2: Column) -> Column:
    """Return whether the secondary type marks a repossessed property. Never null."""
    return strip_text(type_2).eqNullSafe(REPOSSESSED_MARKER)
