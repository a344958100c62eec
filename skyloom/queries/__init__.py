"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. Where a query can be expressed in plain SQL, `sql/` contains the DuckDB equivalent.
"""
