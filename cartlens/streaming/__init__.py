"""Structured Streaming jobs that keep basket results current as lines arrive."""
