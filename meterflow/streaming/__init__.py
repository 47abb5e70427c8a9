"""Structured Streaming versions of the cleaning, scoring, dedupe and merge jobs."""

__all__ = [
]
