"""Idempotent writers for plain Parquet tables."""
