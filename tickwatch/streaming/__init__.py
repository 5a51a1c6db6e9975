"""Structured Streaming jobs: decode, ingest, archive, detect, notify, count."""
