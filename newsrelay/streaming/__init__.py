"""Structured Streaming jobs over the article message topic."""
