"""Structured Streaming jobs: ingest, dedupe, upserts and refreshes."""
