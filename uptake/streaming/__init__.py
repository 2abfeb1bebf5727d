"""Structured Streaming versions of the landing and event jobs."""
