"""Structured Streaming jobs that keep results current as records arrive."""
