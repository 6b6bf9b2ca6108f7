"""Structured Streaming versions of the ingest and routing jobs."""
