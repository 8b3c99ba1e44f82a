"""Structured Streaming jobs: raw ingestion, bronze upserts and running monitors."""
