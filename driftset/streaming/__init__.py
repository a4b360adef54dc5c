"""Structured Streaming jobs that update tables incrementally from new objects, files and labels."""
