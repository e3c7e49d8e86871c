"""Spark SQL expression builders.

They take and return SQL strings for use with ``selectExpr``, ``where`` and ``expr``. A geometry
expression has hundreds of nodes, and passing it as a string takes only one JVM call.
"""
