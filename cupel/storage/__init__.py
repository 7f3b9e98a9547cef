"""Parquet tables with atomic commits, and the warehouse that resolves them by name."""
