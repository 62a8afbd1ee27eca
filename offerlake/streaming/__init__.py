"""Incremental jobs with Structured Streaming: files are processed once as they land."""
