"""Structured Streaming jobs over landed reading files."""
