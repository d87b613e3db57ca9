"""Structured Streaming jobs over landed webhook requests."""
