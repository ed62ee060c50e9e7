"""Readers and writers for Parquet tables, CSV and JSON files, databases and incrementally updated tables."""
