"""Structured Streaming jobs that keep tables up to date without dropping late-arriving rows."""
