"""Whole jobs: cleaning pipelines, star-schema loads and the reports built on them."""
