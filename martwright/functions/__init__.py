"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` and ``agg``.
This lets a wide table be cleaned with a single JVM call instead of several per column.
"""
