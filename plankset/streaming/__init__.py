"""Structured Streaming versions of ingest: landed pages and object rows processed as they arrive."""
