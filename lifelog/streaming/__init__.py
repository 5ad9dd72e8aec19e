"""Incremental ingest as Structured Streaming file streams."""
