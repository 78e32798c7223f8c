"""Structured Streaming over change feeds: drains, previews, folds and view refreshes."""
