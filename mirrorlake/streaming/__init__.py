"""Structured Streaming jobs that keep freshness, run states and read counts current."""
