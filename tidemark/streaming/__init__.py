"""Structured Streaming jobs: continuous ingest and state maintenance."""
