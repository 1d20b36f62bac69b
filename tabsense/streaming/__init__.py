"""Structured Streaming jobs that keep lake and request results current as rows arrive."""
