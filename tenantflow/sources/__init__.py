"""Readers and writers: CSV drops, partitioned Parquet tables and JSON logs."""
