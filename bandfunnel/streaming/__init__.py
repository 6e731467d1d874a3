"""Structured Streaming jobs that update tables with exactly-once semantics and handle arbitrarily late events."""
