"""Structured Streaming jobs: continuous ingestion and continuously
maintained daily facts."""
