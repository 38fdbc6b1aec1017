"""Readers for the sales database: landed Parquet tables, JDBC extracts and text exports."""
