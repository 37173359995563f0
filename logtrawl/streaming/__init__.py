"""Structured Streaming jobs: feed ingest, running counts, burst windows, index refresh."""
