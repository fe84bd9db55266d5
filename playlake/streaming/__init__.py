"""Structured Streaming jobs over the raw events table."""
