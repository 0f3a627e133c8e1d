"""Readers and writers: Parquet, CSV, Excel workbooks, stored tables and databases."""
