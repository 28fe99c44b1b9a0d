"""Readers: Parquet tables, daily CSV files, zip archives, raw text lines
and file listings."""
