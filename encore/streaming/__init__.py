"""Structured Streaming jobs over the store's sales feeds."""
