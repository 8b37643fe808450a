"""Structured Streaming sources, replay-safe sinks and the streaming jobs."""
