"""Structured Streaming jobs. Each micro-batch is published exactly once, even across restarts."""
