"""Readers for Parquet tables, landing folders, archives, delimited dumps and JSON lines."""
