"""rxledger: a PySpark warehouse toolkit for prescriber-by-drug claims.

The package turns landed delimited records into an audited star schema:
tolerant CSV ingest, cleansing of suppressed and malformed values, surrogate
keys, a Type 2 provider dimension, logged data-quality checks, role-dependent
name masking, ranked and period reports, and a clustered Parquet layout.

Layers:

* ``functions``  column expressions (cleansing, numeric parsing, masking)
* ``sources``    landed tables, CSV line parsing, load history
* ``operators``  domain-free DataFrame operators (keys, SCD2, ranking, checks, layout)
* ``plans``      the prescriber model wired from those operators (lazy DataFrames)
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``queries``    runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
