"""Readers and writers for landed tables, Bronze files, the weather archive and Parquet tables."""
