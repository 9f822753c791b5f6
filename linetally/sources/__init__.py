"""Readers: Parquet input tables with declared schemas, raw text files and written reports."""
