"""Readers and writers: Parquet tables, uploaded files, JDBC and exports."""
