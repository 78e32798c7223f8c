"""Operators that prepare training text: scoring, filtering, deduplication and mixing."""
