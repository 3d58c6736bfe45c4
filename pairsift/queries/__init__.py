"""Predefined queries over a folder of the standard tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
