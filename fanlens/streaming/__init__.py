"""Incremental versions of the counting jobs on Structured Streaming."""
