"""Sinks: per-window CSV files and the log sink."""
