"""Structured Streaming jobs over trip source files landing in a folder."""
