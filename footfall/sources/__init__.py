"""Readers and writers for the landing zone, Parquet tables and the SQL warehouse."""
