"""Structured Streaming jobs over vote extracts as they land."""
