"""Structured Streaming jobs over the current feed's extracts."""
