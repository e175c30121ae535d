"""Readers: Parquet tables, zipped CSV archives and headered CSV files."""
