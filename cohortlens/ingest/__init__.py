"""Ingest ZIP archives of CSV files into a landing directory and typed tables."""
