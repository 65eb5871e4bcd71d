"""Readers and writers for Parquet tables, CSV, JSON Lines, saved HTML and incrementally updated tables."""
