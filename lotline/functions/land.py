"""Parse lot sizes, which appear only in listing titles: ``Solar 5,256 metros``, ``Finca 7.5 cuerdas``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import extract_first_match, remove_substrings

# Group 1 captures the number; group 2 captures the unit only if it is cuerdas.
LOT_SIZE_PATTERN = r"(?iU)([0-9][0-9,]*(?:\.[0-9]+)?)\s*(?:m2|m²|metros|(cuerdas|cds))"
SQUARE_METRES_PER_CUERDA = 3930.3956


def lot_area_of(title: Column) -> Column:
    """Return the first lot size in the title in square metres, or null if there is none."""
    size = remove_substrings(extract_first_match(title, LOT_SIZE_PATTERN, 1), ",").cast(
        "double"
    )
    return size * F.when(
        extract_first_match(title, LOT_SIZE_PATTERN, 2).isNotNull(),
        SQUARE_METRES_PER_CUERDA,
    ).otherwise(1.0)
