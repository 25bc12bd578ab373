"""Structured Streaming jobs over the forecast topic."""
