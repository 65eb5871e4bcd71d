"""Lotline: Spark pipelines that turn scraped real-estate search results into market reports."""

__version__ = "0.1.0"
