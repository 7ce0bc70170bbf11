"""Readers for delivered JSON files and for the Parquet dataset."""
