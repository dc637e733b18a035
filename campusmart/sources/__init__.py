"""Readers and writers: Parquet tables, CSV files, workbooks, SQL dumps and relational databases."""
