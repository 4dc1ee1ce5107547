"""Predefined queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains the market tables listed in ``inputs``. Queries that write output use a new
folder under ``spark.checkpoint.dir``; to choose the output path, call the underlying job directly.

Queries that can be expressed in SQL have an equivalent DuckDB statement alongside them. The tests
compare the two results.
"""
