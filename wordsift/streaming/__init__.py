"""Structured Streaming jobs over arriving lines and files."""
