"""Operators for building text corpora: sharding, mixing, archives, tokens, duplicates, filters."""
