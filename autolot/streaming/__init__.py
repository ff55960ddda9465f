"""Structured Streaming jobs: the snapshot merge and request scoring."""
