"""Extract listing attributes from URLs."""

from pyspark.sql import Column

from lotline.functions.text import extract_first_match

# The capture group is optional so that the pattern always matches the first "?ID=" in a URL.
LISTING_ID_PATTERN = r"\?ID=([0-9]{1,18}(?![0-9]))?"
MULTI_SELLER_MARKER = "MultipleSellers"


def listing_id_of(link: Column) -> Column:
    """Extract the listing ID (1 to 18 digits immediately after the first ``?ID=``), or null if there is none."""
    return extract_first_match(link, LISTING_ID_PATTERN).cast("bigint")


def is_multi_seller(link: Column) -> Column:
    """Return whether the URL contains the multi-seller marker (case-sensitive)."""
    return link.contains(MULTI_SELLER_MARKER)
