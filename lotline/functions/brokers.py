"""Extract and normalize broker names, which cards expose only as logo alt text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.links import is_multi_seller
from lotline.functions.text import empty_to_null, strip_text, remove_substrings

# Placeholders for listings without a broker name.
MULTIPLE_SELLERS = "Multiple Sellers"
NO_BROKER = "No Broker"

# Suffixes that firms append to their name: branch, office number and license number.
# Regex flags: U makes whitespace and digit classes Unicode-aware; d makes line feed the only line terminator.
BRANCH_SUFFIX_PATTERN = r"(?Ud)\s*-\s*.*$"
OFFICE_NUMBER_PATTERN = r"(?U)\s*#\d+"
LICENSE_NUMBER_PATTERN = r"(?U)\s*lic\.\s*\d+"
SUFFIX_MARKERS = ("-", "#", "lic.")

FIRM_NAME_SEPARATOR = " de "


def extract_broker(link: Column, broker_alt: Column) -> Column:
    """Return ``MULTIPLE_SELLERS`` for multi-seller listings, otherwise the logo alt text, or ``NO_BROKER`` if null."""
    return F.when(is_multi_seller(link), MULTIPLE_SELLERS).otherwise(
        F.coalesce(broker_alt, F.lit(NO_BROKER))
    )


def strip_broker_suffix(broker: Column) -> Column:
    """Truncate the name at its first hyphen, even within a hyphenated surname."""
    return F.regexp_replace(broker, BRANCH_SUFFIX_PATTERN, "")


def strip_broker_number(broker: Column) -> Column:
    """Remove all office numbers, such as ``#12``."""
    return F.regexp_replace(broker, OFFICE_NUMBER_PATTERN, "")


def strip_broker_license(broker: Column) -> Column:
    """Remove all license numbers, such as ``lic. 77``. Matches lowercase only."""
    return F.regexp_replace(broker, LICENSE_NUMBER_PATTERN, "")


def clean_broker(broker: Column) -> Column:
    """Remove the branch suffix, office numbers and license numbers, in that order, then trim whitespace."""
    # Most names have no suffix, and a substring check is much cheaper than the regexes.
    has_suffix_marker = reduce(or_, map(broker.contains, SUFFIX_MARKERS))
    without_suffixes = strip_broker_license(
        strip_broker_number(strip_broker_suffix(broker))
    )
    return strip_text(F.when(has_suffix_marker, without_suffixes).otherwise(broker))


def strip_site_name(broker: Column, site_name: str) -> Column:
    """Remove the site name, which prefixes every logo's alt text, and trim whitespace."""
    return strip_text(remove_substrings(broker, site_name))


def firm_of(link: Column, broker_alt: Column) -> Column:
    """Return the normalized firm name for grouping, or null for multi-seller listings and logos without a firm.

    Logo alt text has the format ``<site> <neighborhood> de <firm>``, so it varies across a firm's listings.
    The firm name is the text after the last `` de ``, lowercased and truncated at the first suffix marker.
    """
    firm_name = F.lower(F.substring_index(broker_alt, FIRM_NAME_SEPARATOR, -1))
    for marker in SUFFIX_MARKERS:
        firm_name = F.substring_index(firm_name, marker, 1)
    has_no_firm = is_multi_seller(link) | ~broker_alt.contains(FIRM_NAME_SEPARATOR)
    return empty_to_null(F.when(has_no_firm, "").otherwise(strip_text(firm_name)))
