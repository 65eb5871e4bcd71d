"""Parse and validate asking prices as exact decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import extract_first_match, remove_substrings

AMOUNT_TYPE = "decimal(18,2)"
PLAIN_NUMBER_PATTERN = r"(?U)\A\s*+([0-9]{1,15}(?:\.[0-9]+)?)\s*+\z"

# Amounts outside this range are placeholders such as $1 or $99,999,999, not asking prices.
MIN_PLAUSIBLE_PRICE = 10_000
MAX_PLAUSIBLE_PRICE = 20_000_000


def _strip_price_formatting(price: Column) -> Column:
    return remove_substrings(price, "$", ",")


def parse_price(price: Column, strict: bool = False) -> Column:
    """Parse a price such as ``$184,900`` into a decimal, rounded half up to cents.

    Null or empty input returns null. Other non-numeric text (``Llame``, ``$150K``, a range) also
    returns null or, if ``strict`` is set, fails the job with an error that includes the text.
    """
    amount = extract_first_match(
        _strip_price_formatting(price), PLAIN_NUMBER_PATTERN
    ).cast(AMOUNT_TYPE)
    if not strict:
        return amount
    parse_error = F.raise_error(F.format_string("Price is not a number: '%s'", price))
    return F.when(is_invalid_price(price), parse_error).otherwise(amount)


def price_status(price: Column) -> Column:
    """Return the parse status of the price: ``ok``, ``absent``, ``empty`` or ``invalid``."""
    return (
        F.when(price.isNull(), "absent")
        .when(price == "", "empty")
        .when(_strip_price_formatting(price).rlike(PLAIN_NUMBER_PATTERN), "ok")
        .otherwise("invalid")
    )


def is_invalid_price(price: Column) -> Column:
    """Return whether the price is non-empty text that cannot be parsed as a number. Never null."""
    return price_status(price) == "invalid"


def is_plausible_price(amount: Column) -> Column:
    """Return whether the amount is in the plausible price range, which excludes placeholder values."""
    return amount.between(MIN_PLAUSIBLE_PRICE, MAX_PLAUSIBLE_PRICE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_amount(amount: Column) -> Column:
    """Return an aggregate expression for the mean of the non-null amounts.

    The sum is exact and divided once, so the result does not depend on how rows are partitioned.
    """
    return safe_divide(F.sum(amount), F.count(amount))
