"""Structured Streaming jobs over arriving visit rows."""
