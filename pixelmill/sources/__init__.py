"""Readers and writers for binary image files, Parquet tables, model parameters and JSON Lines."""
