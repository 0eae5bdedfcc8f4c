"""Structured Streaming jobs that ingest logs and incrementally update tables."""
