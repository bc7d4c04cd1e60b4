"""Incremental loads and streaming aggregates built on Structured Streaming."""
