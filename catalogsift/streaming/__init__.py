"""Structured Streaming search jobs for incoming fragments, changes and requests."""
