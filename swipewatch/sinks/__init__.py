"""Output sinks. File sinks commit by renaming a fully written folder, so writes are safe to retry."""
