"""Structured Streaming jobs over packet rows and capture files."""
