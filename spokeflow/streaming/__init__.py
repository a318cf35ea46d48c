"""Structured Streaming jobs that consume the feeds and resume from checkpoints after a restart."""
