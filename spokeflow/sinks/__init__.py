"""Output sinks. Existing files are never deleted or overwritten."""
