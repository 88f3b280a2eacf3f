"""Structured Streaming jobs over the call log, arriving as files."""
