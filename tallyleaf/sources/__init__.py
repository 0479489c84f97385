"""Readers and writers for Parquet tables, CSV files and records, and batch tables."""
