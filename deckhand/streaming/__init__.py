"""Structured Streaming versions of the event and inventory aggregates."""
