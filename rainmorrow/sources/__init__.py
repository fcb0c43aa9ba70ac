"""Readers and writers for Parquet tables, CSV files, uploads and commit-based tables."""
