"""Predefined jobs over a directory of the service's tables. Each takes a Spark session and that directory.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. To set the location or any other parameter,
call the underlying operator, plan or stream directly. Each module has a ``<module>_sql`` counterpart with equivalent
DuckDB queries wherever SQL can express the result; the tests compare the two.
"""
