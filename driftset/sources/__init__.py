"""Readers and writers: catalogue tables, delimited text, image files and versioned outputs."""
