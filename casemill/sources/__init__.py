"""Readers for Parquet tables, XLSX workbooks and folder trees."""
