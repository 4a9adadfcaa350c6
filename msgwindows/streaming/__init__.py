"""Structured Streaming helpers: replaying captures and running the jobs as streams."""
