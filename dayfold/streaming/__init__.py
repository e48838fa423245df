"""Structured Streaming versions of the hourly and daily jobs."""
