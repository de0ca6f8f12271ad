"""Structured Streaming jobs: incremental ad ingestion and streaming valuations."""
