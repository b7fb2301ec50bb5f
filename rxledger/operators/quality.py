"""Data-quality checks that yield one logged result row each.

A result row is ``check_name, layer, records_checked, records_failed,
failure_rate_pct, status, checked_at``. The rate is ``100 * failed /
checked`` rounded half away from zero to 2 places, NULL when nothing was
checked or the failed count is NULL. Each check is one aggregation pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.numeric import exact_round_ratio_decimal
from rxledger.operators.ranking import latest_per_key

CHECK_COLUMNS = (
    "check_name",
    "layer",
    "records_checked",
    "records_failed",
    "failure_rate_pct",
    "status",
    "checked_at",
)

RATE = "decimal(18,2)"

# Status order of the scorecard when two results share a timestamp: the most
# severe wins.
SEVERITY = ("FAIL", "WARN", "PASS")


def _stamp(checked_at: _dt.datetime | Column | None) -> Column:
    if checked_at is None:
        return F.current_timestamp()
    if isinstance(checked_at, Column):
        return checked_at
    return F.lit(checked_at).cast("timestamp")


def _finish(counts: DataFrame, check_name: str, layer: str, status: Column,
            checked_at: _dt.datetime | Column | None) -> DataFrame:
    return counts.select(
        F.lit(check_name).alias("check_name"),
        F.lit(layer).alias("layer"),
        F.col("records_checked").cast("bigint").alias("records_checked"),
        F.col("records_failed").cast("bigint").alias("records_failed"),
        exact_round_ratio_decimal("records_failed", "records_checked", 2, scale=100, dtype=RATE).alias(
            "failure_rate_pct"
        ),
        status.alias("status"),
        _stamp(checked_at).alias("checked_at"),
    )


def _counts(df: DataFrame, failed: Column, records: str | None = None) -> DataFrame:
    # sum() over no rows is NULL, which the status rules rely on.
    number = F.lit(1) if records is None else F.col(records)
    return df.agg(
        F.coalesce(F.sum(number), F.lit(0)).alias("records_checked"),
        F.sum(F.when(failed, number).otherwise(F.lit(0))).alias("records_failed"),
    )


def null_rate(df: DataFrame, column: str, check_name: str, layer: str, max_pct: int = 1,
              checked_at: _dt.datetime | Column | None = None) -> DataFrame:
    """Share of rows with ``column`` NULL; PASS when the unrounded rate is
    below ``max_pct`` percent, else FAIL (also on empty input)."""
    counts = _counts(df, F.col(column).isNull())
    below = (F.col("records_failed") * F.lit(100)) < (F.col("records_checked") * F.lit(max_pct))
    status = F.when((F.col("records_checked") > 0) & below, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return _finish(counts, check_name, layer, status, checked_at)


def no_violations(df: DataFrame, violation: Column, check_name: str, layer: str, fail_status: str = "FAIL",
                  checked_at: _dt.datetime | Column | None = None, records: str | None = None) -> DataFrame:
    """Rows matching ``violation``; PASS only when there are none, else
    ``fail_status`` (also on empty input, where the count is NULL).

    Where the rows are sums, ``records`` names the column that says of how many.
    """
    counts = _counts(df, violation, records)
    status = F.when(F.col("records_failed") == 0, F.lit("PASS")).otherwise(F.lit(fail_status))
    return _finish(counts, check_name, layer, status, checked_at)


def reconcile(source: DataFrame, target: DataFrame, check_name: str, layer: str, tolerance: int = 1000,
              checked_at: _dt.datetime | Column | None = None) -> DataFrame:
    """Row-count gap between two tables; PASS below ``tolerance`` rows, else WARN.

    Both tables are counted in one pass over their union, each side pruned
    to no columns.
    """
    tagged = source.select(F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        target.select(F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("__a"), F.lit(0)).alias("records_checked"),
        F.coalesce(F.sum("__b"), F.lit(0)).alias("__target"),
    ).withColumn("records_failed", F.abs(F.col("records_checked") - F.col("__target")))
    status = F.when(F.col("records_failed") < tolerance, F.lit("PASS")).otherwise(F.lit("WARN"))
    return _finish(totals, check_name, layer, status, checked_at)


def scorecard(log: DataFrame) -> DataFrame:
    """The latest result of each check name (exact text; layer not in the key).

    Ties on the timestamp go to the most severe status (FAIL, WARN, PASS,
    then other text ascending), then the larger failed count with NULL
    first, then the larger checked count, then layer ascending.
    """
    severity = F.when(F.col("status") == SEVERITY[0], 0).when(F.col("status") == SEVERITY[1], 1).when(
        F.col("status") == SEVERITY[2], 2
    ).otherwise(3)
    order = [
        -F.unix_micros(F.col("checked_at")),
        severity,
        F.col("status"),
        F.col("records_failed").isNotNull().cast("int"),
        -F.col("records_failed"),
        -F.col("records_checked"),
        F.col("layer"),
    ]
    return latest_per_key(log.select(*CHECK_COLUMNS), ["check_name"], order, largest=False)


def run_time() -> Column:
    """The clock time of this run, fixed when called."""
    return F.lit(_dt.datetime.now()).cast("timestamp")
