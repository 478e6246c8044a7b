"""Structured Streaming jobs that keep a lake's tables up to date. Late-arriving rows are never dropped."""
