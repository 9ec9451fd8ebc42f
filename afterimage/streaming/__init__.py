"""Structured Streaming jobs that incrementally process landed pulls and new lake data."""
