"""Predefined queries that run the jobs and operators on a folder of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Intermediate tables are written to
scratch space, so the input folder is never modified. Where a query can be expressed in SQL, a constant
below the function holds the equivalent DuckDB query, and the tests compare the two results.
"""
