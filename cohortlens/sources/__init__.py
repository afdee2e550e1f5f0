"""Readers for Parquet tables, zip archives, incoming CSV files and user-supplied SQL."""
