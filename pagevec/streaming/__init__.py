"""Structured Streaming jobs: continuous ingest, deletions, upload volume, search."""
