"""Readers and writers for Parquet tables, tab-delimited text and incremental batch tables."""
