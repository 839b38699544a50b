"""Structured Streaming jobs. Each resumes from its checkpoint and returns the table that it maintains."""
