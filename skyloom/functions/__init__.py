"""Spark SQL expression builders.

Each takes SQL expression strings, usually column names, and returns an expression string. They can
be nested, work in `selectExpr`, `where`, `F.expr` and `spark.sql`, and run as generated JVM code.
"""
