"""Structured Streaming jobs: event ingestion, live switch windows, incremental scoring."""
