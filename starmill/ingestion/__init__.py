"""Ingestion of source CSV files into the append-only raw history, with audit logging."""
