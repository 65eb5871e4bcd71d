"""Spark MLlib models trained on listings, and a forecast of new listings."""
