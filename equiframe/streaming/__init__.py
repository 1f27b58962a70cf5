"""Structured Streaming jobs over landed exports."""
