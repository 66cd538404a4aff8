"""Structured Streaming jobs: telemetry ingest and running daily totals."""
