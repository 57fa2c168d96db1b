"""Temporal queries and maintenance jobs for the versioned raw history."""
