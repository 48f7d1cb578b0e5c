"""Readers and writers: table schemas, Parquet and CSV sources and sinks, model storage."""
