"""Readers of raw inputs, writers of warehouse tables, and the shared work folder."""
