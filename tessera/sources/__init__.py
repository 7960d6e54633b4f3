"""Readers and writers: Parquet tables, text lines, CSV, JDBC, keyed tables, per-batch output."""
