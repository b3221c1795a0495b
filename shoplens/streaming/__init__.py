"""Structured Streaming versions of the cleaning job and of the live counters."""
