"""Declared schemas, readers for the provider's exports, and Parquet tables."""
