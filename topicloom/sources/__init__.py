"""Readers and writers: Parquet tables, text files, databases, saved models and search servers."""
