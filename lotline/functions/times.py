"""UTC date and duration helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_period_index(moment: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-long period containing the timestamp, counted from the Unix epoch."""
    return _floor_div(F.unix_micros(moment), seconds * MICROS_PER_SECOND)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(moment, SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(moment: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(moment), "week")


def utc_month_start(moment: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(moment), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded toward negative infinity."""
    return _floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def add_seconds(moment: Column, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(moment) + seconds * MICROS_PER_SECOND)
