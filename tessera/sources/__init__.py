"""Readers and writers: Parquet tables, raw text files and delimited text."""
