"""Structured Streaming jobs over purchase lines arriving as files."""
