"""Structured Streaming jobs over the raw change-log stream."""
