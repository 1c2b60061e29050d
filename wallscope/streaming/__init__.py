"""Structured Streaming versions of the incremental feature tables."""
