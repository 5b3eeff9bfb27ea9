"""Readers and writers: Parquet tables, XML page dumps, the working folder."""
