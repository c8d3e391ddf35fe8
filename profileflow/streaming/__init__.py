"""Structured Streaming jobs and their replay-safe batch sinks."""
