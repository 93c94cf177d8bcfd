"""Structured Streaming jobs: file ingestion, streaming upserts and streaming dimensions."""
