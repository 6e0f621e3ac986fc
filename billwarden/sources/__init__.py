"""Readers and writers for file directories, intermediate datasets, and Parquet and SQL tables."""
