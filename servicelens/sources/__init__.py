"""Readers and writers: Parquet tables, CSV and workbook exports, result sinks."""
