"""Structured Streaming jobs: ingest, running totals, daily counts and keyed upserts."""
