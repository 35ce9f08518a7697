"""Readers and writers: named Parquet tables and line-oriented text files."""
