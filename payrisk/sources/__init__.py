"""Readers and writers: Parquet tables, CSV landing feeds, model bundles."""
