"""Reusable DataFrame operators: keys, lookups, dimensions, rankings and quality checks."""
