"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the Parquet tables declared in `sources.tables`. If a query can be
expressed in SQL, the `<QUERY>_SQL` constant below it is the DuckDB reference that tests compare it
against. Queries that run a write job use scratch storage; call the job directly to keep its output.
"""
