"""Structured Streaming jobs over articles that arrive as files."""
