"""Readers for snapshot files and stored tables."""
