"""Structured Streaming versions of ingest, dedupe and scoring."""
