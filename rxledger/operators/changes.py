"""Differences between two versions of a table, as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, count_col: str = "row_change") -> DataFrame:
    """Each distinct row that the two tables do not have equally often, and how many more ``after`` has.

    Rows are equal when all columns are, NULLs included. Both tables are summed
    up together, on the map side first, so that a row that occurs very often
    does not crowd a task.
    """
    both = before.withColumn(count_col, F.lit(-1)).unionByName(after.withColumn(count_col, F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum(count_col).alias(count_col)).filter(F.col(count_col) != 0)


def apply_changes(table: DataFrame, changes: DataFrame, count_col: str = "row_change") -> DataFrame:
    """``table`` with the changes of :func:`row_changes` made."""
    counted = table.withColumn(count_col, F.lit(1).cast("bigint")).unionByName(changes)
    left = counted.groupBy(*table.columns).agg(F.sum(count_col).alias(count_col))
    return left.select(*table.columns, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int"))).alias("__copy")).drop("__copy")
