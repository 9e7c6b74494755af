"""Structured Streaming jobs: raw-table ingest, window table, live preview, pipeline."""
