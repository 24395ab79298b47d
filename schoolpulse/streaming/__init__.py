"""Structured Streaming jobs: exactly-once ingest, running counts and keyed upserts."""
