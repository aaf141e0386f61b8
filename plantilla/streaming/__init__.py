"""Structured Streaming jobs: file ingestion and keyed review upserts."""
