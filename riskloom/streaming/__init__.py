"""Structured Streaming jobs that incrementally update the output tables."""
