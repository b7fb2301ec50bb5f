"""The load history of the landing table: what was loaded, when, and how well."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.operators.ranking import latest_per_key
from rxledger.sources.catalog import LANDING_TABLE_NAME

# Statuses under which a file counts as loaded (its good records are in).
LOADED_STATUSES = ("LOADED", "PARTIAL")


def loaded_files(history: DataFrame, table_name: str = LANDING_TABLE_NAME) -> DataFrame:
    """Distinct names of files loaded (fully or partly) into ``table_name``."""
    return (
        history.filter((F.col("table_name") == table_name) & F.col("status").isin(*LOADED_STATUSES))
        .select(F.col("file_name").alias("src_file"))
        .distinct()
    )


def recent_loads(history: DataFrame, until: _dt.datetime | Column | None = None, hours: int = 2,
                 table_name: str = LANDING_TABLE_NAME) -> DataFrame:
    """Load attempts of ``table_name`` in the ``hours`` up to ``until`` (both ends
    inclusive); ``until`` defaults to the latest load time in the history."""
    of_table = history.filter(F.col("table_name") == table_name)
    cols = ["file_name", "status", "row_count", "row_parsed", "error_count", "loaded_at"]
    if until is None:
        until = history.agg(F.max("loaded_at")).first()[0]
        if until is None:
            return of_table.select(*cols).limit(0)
    end = until if isinstance(until, Column) else F.lit(until).cast("timestamp")
    return of_table.filter(
        (F.col("loaded_at") <= end) & (F.col("loaded_at") >= F.timestamp_add("HOUR", F.lit(-hours), end))
    ).select(*cols)


def reconcile_with_history(raw: DataFrame, history: DataFrame, table_name: str = LANDING_TABLE_NAME) -> DataFrame:
    """Per landed file: rows present, distinct lines, and the row count its
    latest successful load reported (NULL when none)."""
    present = raw.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_present"),
        F.count_distinct("src_line").cast("bigint").alias("distinct_lines"),
    )
    ok = history.filter((F.col("table_name") == table_name) & F.col("status").isin(*LOADED_STATUSES)).select(
        "file_name", "loaded_at", "row_count"
    )
    last = latest_per_key(ok, ["file_name"], [F.col("loaded_at"), F.col("row_count")])
    reported = last.select(F.col("file_name").alias("src_file"), F.col("row_count").alias("rows_reported"))
    return present.join(reported, "src_file", "left").select(
        F.col("src_file").alias("file_name"), "rows_present", "distinct_lines", "rows_reported"
    )


def history_rows(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Audit rows with the columns and types of the history; those that the audit lacks are NULL."""
    return audit.select(
        *[(F.col(f.name) if f.name in audit.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in history.schema.fields]
    )
