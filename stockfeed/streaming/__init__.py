"""Structured Streaming jobs over landed capture files."""
