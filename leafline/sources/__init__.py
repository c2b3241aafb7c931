"""Readers for Parquet tables, feeds and delimited text files."""
