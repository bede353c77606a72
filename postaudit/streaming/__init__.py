"""Structured Streaming jobs: continuous page ingestion and running totals."""
