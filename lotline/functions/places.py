"""Neighborhood and city from a location such as ``Barrio-Alto , Peñón``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import empty_to_null, strip_text


def fill_location(location: Column) -> Column:
    """Replace a null location with an empty string."""
    return F.coalesce(location, F.lit(""))


def split_location(location: Column) -> tuple[Column, Column]:
    """Split on the first comma and trim both parts. The second part is null if there is no comma."""
    comma_pos = F.instr(location, ",")
    city = F.when(comma_pos > 0, strip_text(F.substr(location, comma_pos + 1)))
    return strip_text(F.substring_index(location, ",", 1)), city


def neighborhood_of(location: Column) -> Column:
    """Return the neighborhood, which may be empty."""
    return split_location(location)[0]


def city_of(location: Column) -> Column:
    """Return the city, including its area if present, or null if the location has no city."""
    return empty_to_null(split_location(location)[1])
