"""Readers and writers: Parquet tables, CSV corpora and score files, vector files."""
