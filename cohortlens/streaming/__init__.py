"""Incremental reports and extracts on Structured Streaming."""
