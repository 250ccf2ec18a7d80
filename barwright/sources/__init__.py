"""Readers and writers: Parquet and CSV tables, landed provider files and versioned tables."""
