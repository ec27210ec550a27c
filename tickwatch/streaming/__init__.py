"""Structured Streaming jobs: ingest, continuous refresh and the incremental panic mart."""
