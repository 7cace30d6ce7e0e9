"""Structured Streaming jobs over arriving encounters and observations."""
