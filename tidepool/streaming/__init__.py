"""Structured Streaming jobs: windowed review statistics and document change feeds."""
