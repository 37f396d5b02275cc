"""Readers and writers: Parquet tables, CSV text, JSON documents, topic dumps, catalog tables."""
