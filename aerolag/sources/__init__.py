"""Readers and writers for Parquet tables, raw CSV input, CSV exports and keyed tables."""
