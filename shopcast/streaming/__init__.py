"""Incremental jobs over export files as they arrive (Structured Streaming)."""
