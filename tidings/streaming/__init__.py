"""Structured Streaming jobs: ingest, analysis, de-duplication and running counts."""
