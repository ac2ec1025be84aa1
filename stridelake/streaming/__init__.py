"""Structured Streaming jobs. Each keeps its own checkpoint and can be stopped and restarted at any time."""
