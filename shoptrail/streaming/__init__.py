"""Structured Streaming jobs that read the live feeds and CSV landing folders."""
