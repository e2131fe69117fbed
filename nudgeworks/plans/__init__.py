"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The data directory contains the tables in `schemas.TABLES`. Queries that run a job point it at a
scratch directory and return its output. Each module has a companion `_sql` module that computes
the same results in plain DuckDB SQL, as an independent reference implementation.
"""
