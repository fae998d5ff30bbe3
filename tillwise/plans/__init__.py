"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables also take an ``output_dir``; if it is omitted, each run writes to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with reference queries in DuckDB SQL,
written independently of the Spark code, which the tests use to verify the results.
"""
