"""Parquet sinks that let an interrupted job resume without losing or duplicating rows."""
