"""Job entry points that run the entity resolution steps on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.linking import firms, homes, redirects
from lotline.sources.tables import read_cards, read_probes


def cross_posted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes that several firms advertise at the same price under different IDs."""
    return homes.cross_posted_homes(read_cards(spark, data_dir))


def same_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared property ID to all listings of the same home, whether reposted or cross-posted."""
    return homes.same_property_groups(read_cards(spark, data_dir))


def broker_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each firm to one canonical name."""
    return firms.broker_spelling_groups(read_cards(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the redirect chain of each reposted listing to its final listing."""
    return redirects.resolve_redirects(read_probes(spark, data_dir))


def home_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report with listings deduplicated so that each home counts once."""
    return homes.home_city_summary(read_cards(spark, data_dir))
