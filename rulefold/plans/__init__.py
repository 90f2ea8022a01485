"""Predefined queries over a directory of Parquet tables, called as ``query(spark, data_dir)``.

Queries that write output take an optional ``target`` directory, which defaults to a temporary one.
For a module ``x``, ``x_sql`` defines the expected results as DuckDB reference queries.
"""
