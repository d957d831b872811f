"""Structured Streaming jobs over topic record streams."""
