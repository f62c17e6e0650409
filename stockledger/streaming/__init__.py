"""Structured Streaming jobs over the movement log."""
