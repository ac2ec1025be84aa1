"""Readers and writers: CSV, topics, Parquet tables, streaming folders and shared scratch space."""
