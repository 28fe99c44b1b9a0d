"""Incremental loads and running reports with Structured Streaming."""
