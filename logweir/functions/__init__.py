"""Spark expressions for row-level parsing, formatting and validation."""
