"""Readers and writers: Parquet tables, message logs, trip CSV, upsert and archive sinks."""
