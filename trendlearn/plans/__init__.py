"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Queries that can be
expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect, which the tests use
as the reference implementation.
"""
