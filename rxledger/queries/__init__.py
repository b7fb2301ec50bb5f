"""Runnable jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.

Modules keep beside each job the DuckDB SQL that states the same result over
the same tables; the test suite compares the two.
"""
