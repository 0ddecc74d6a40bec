"""Structured Streaming jobs: continuous ingest, change apply, dedup."""
