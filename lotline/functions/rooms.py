"""Parse bedroom and bathroom counts from text such as ``3 Cuartos | 2 Baños``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import extract_first_match

# The site's format for both counts. Flags: U matches Unicode whitespace; d makes line feed the only line terminator.
ROOM_COUNTS_PATTERN = r"(?Ud)([0-9]+)\s+Cuartos.*\|\s*([0-9]+)\s+Baños"


def parse_rooms(rooms: Column) -> tuple[Column, Column]:
    """Return the bedroom and bathroom counts. Both are null unless the text contains both."""
    bedrooms, bathrooms = (
        extract_first_match(rooms, ROOM_COUNTS_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return bedrooms, bathrooms


def fill_room_counts(count: Column) -> Column:
    """Replace null with 0, the sentinel value for an unknown room count in listings."""
    return F.coalesce(count, F.lit(0))


def bedrooms_of(rooms: Column) -> Column:
    """Return the number of bedrooms, or 0 if unknown."""
    return fill_room_counts(parse_rooms(rooms)[0])


def bathrooms_of(rooms: Column) -> Column:
    """Return the number of bathrooms, or 0 if unknown."""
    return fill_room_counts(parse_rooms(rooms)[1])
