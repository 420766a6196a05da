"""Spark SQL expression builders.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The catalogue's projections are sixty columns wide, and strings need
only one JVM call per column instead of one per operator. Always embed values in an expression
through :func:`marquee.functions.sql.literal`.
"""
