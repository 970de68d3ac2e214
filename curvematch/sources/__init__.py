"""Readers and writers: Parquet inputs, CSV files and stored tables."""
