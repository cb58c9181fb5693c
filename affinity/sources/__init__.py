"""Readers and writers: Parquet table folders, CSV, JSON lines and text reports."""
