"""Structured Streaming jobs: ingestion, dead-letter reading, dedupe, live facts."""
