"""Structured Streaming jobs for incoming forms and records."""
