"""Structured Streaming versions of the cleaning, scoring and screening jobs."""
