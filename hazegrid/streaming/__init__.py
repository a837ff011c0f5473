"""Structured Streaming jobs that incrementally update tables as readings arrive."""
