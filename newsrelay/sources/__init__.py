"""Readers: stored tables, JSON dumps, CSV dialects and the message topic."""
