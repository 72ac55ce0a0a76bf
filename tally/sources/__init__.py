"""Readers and writers: Parquet table folders and Latin-1 CSV extracts."""
