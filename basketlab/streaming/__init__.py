"""Structured Streaming versions of ingest and of the per-key tables."""
