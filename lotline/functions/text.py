"""String helpers shared by the other column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's ``trim`` only removes spaces by default.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring), F.lit(""))
    return text


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match. Return null if there is no match or the group is empty."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words in the text, where a word is three or more consecutive letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), 0))
