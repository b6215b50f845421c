"""Structured Streaming jobs: ingest, enrich and upsert, and running them together."""
