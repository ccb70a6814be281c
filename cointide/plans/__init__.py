"""Predefined jobs. Each takes a Spark session and a data directory, composes operators and returns the result.

Jobs that write tables also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``_sql`` module that computes the same results in DuckDB SQL as a reference for tests.
"""
