"""Readers and writers: raw files, Parquet tables and versioned keyed tables."""
