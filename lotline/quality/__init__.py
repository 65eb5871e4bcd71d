"""Data quality checks for crawl output, and recovery of data that standard ingestion silently drops."""
