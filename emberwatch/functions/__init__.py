"""Column expressions shared by the operators.

The helpers take and return Spark SQL expression strings for use with ``selectExpr``, ``where`` and ``expr``.
They use only built-in functions and never depend on the session time zone.
"""
