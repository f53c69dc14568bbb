"""Runnable jobs: each reads the tables under a folder and returns one result.

Every job has the signature `(spark, table_dir, **parameters) -> DataFrame`
and is lazy unless its purpose is to write (ingest, streams, model stores).
Modules also carry equivalent SQL (DuckDB dialect, tables as views by name)
that states the same result independently; the test suite compares the two.
"""
