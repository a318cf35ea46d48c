"""Batch jobs that read feeds and write files or tables."""
