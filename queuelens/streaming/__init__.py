"""Structured Streaming jobs over upload rows arriving as files."""
