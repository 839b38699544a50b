"""Readers for Parquet tables and for delivered CSV and JSON files."""
