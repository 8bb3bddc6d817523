"""Readers and writers: the given Parquet tables, landed CSV records, the table store."""
