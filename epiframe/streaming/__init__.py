"""Structured Streaming versions of the ingest and the country rollups."""
