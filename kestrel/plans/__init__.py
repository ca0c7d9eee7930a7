"""Whole jobs: each takes ``(spark, tables_root)`` and returns a DataFrame."""
