"""Structured Streaming jobs that keep the stores current as captures arrive."""
