"""Readers and writers for raw text files, Parquet tables and versioned tables."""
