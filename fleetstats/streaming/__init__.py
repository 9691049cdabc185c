"""Structured Streaming jobs that keep warehouse results up to date from arriving files."""
