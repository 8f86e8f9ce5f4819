"""Structured Streaming jobs that incrementally update tables as log records arrive."""
