"""Structured Streaming jobs over the visit topic."""
