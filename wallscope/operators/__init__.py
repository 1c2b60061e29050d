"""Reusable DataFrame operators that the query plans are built from."""
