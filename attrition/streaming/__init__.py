"""Structured Streaming jobs over scoring requests: scores, rejects, prediction log, live counts."""
