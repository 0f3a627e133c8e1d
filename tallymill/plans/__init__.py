"""Predefined pipelines over a directory of input tables. Each takes ``(spark, data_dir)``.

The directory contains ``<name>.parquet`` for each table described in the README and is never
modified. Pipelines that write output use a temporary directory that exists for the lifetime of the
application.

Each module has a ``<module>_sql`` counterpart that computes the same results in DuckDB SQL. The
tests use it as an independent reference implementation.
"""
