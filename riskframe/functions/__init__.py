"""Builders for row-level Spark SQL expression strings, for ``selectExpr``, ``where`` and ``expr``.

SQL strings are parsed in a single JVM call regardless of table width. Only built-in functions are used.
"""
