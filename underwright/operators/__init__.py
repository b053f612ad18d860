"""Reusable, storage-agnostic operators that take DataFrames and column names."""
