"""Structured Streaming jobs over booking export files as they arrive."""
