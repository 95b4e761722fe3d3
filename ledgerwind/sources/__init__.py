"""Readers and writers for CSV, Extended JSON, Parquet tables, databases and web services."""
