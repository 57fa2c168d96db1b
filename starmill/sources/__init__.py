"""Storage layer: landed files, Parquet tables and catalog entries."""
