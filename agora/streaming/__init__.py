"""Structured Streaming jobs over arriving marketplace rows."""
