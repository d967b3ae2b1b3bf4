"""Structured Streaming jobs over tick message streams."""
