"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a projected expression into every filter on it, so a regex would run several times.
    Wrapping it in a generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
