"""Helpers to compare a Spark result with a DuckDB reference result."""
