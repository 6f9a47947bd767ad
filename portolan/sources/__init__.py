"""Readers and writers: raw Parquet tables, delimited text, SAS extracts, stored tables
and the code-list format text."""
