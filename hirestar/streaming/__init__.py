"""Structured Streaming jobs that keep results current as booking rows arrive."""
