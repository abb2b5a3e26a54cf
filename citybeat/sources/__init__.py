"""Readers and writers: the report tables, CSV files and Parquet tables."""
