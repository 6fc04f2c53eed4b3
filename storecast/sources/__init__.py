"""Readers: landed Parquet, declared external tables, stages, CSV, JDBC, HTTP."""
