"""Structured Streaming versions of the stateless jobs."""
