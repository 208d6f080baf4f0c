"""Structured Streaming forms of the monitor's jobs."""
