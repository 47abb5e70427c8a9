"""Readers and writers: parquet tables, CSV files, landed exports, warehouse."""
