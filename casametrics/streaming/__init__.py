"""Structured Streaming jobs that keep derived tables current as export lines arrive."""
