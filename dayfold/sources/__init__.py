"""Readers: stored Parquet tables, catalog tables, text exports and JDBC."""
