"""Reusable Spark SQL expressions.

These functions take and return SQL strings. A payment has about thirty columns, and sending one expression to the JVM
to parse is much faster than the hundreds of Py4J calls needed to build it from ``Column`` objects.
"""
