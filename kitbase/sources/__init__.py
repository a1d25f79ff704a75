"""Readers for the catalog tables: Parquet table folders and landed CSV files."""
