"""Type 2 slowly changing dimensions on immutable snapshots.

A dimension row is ``key, natural key, attributes..., effective_date,
expiry_date, is_current``. Applying a source expires the current rows whose
tracked attributes changed and inserts new current versions; the result is a
new snapshot, written once, so expiries and insertions become visible
together.

Change detection reduces the source to one summary row per natural key
(smallest and largest value and a NULL flag per tracked column, all partial
aggregates) and left-joins it to the dimension. That replaces a join with an
OR of inequalities, which Spark could only run as a nested loop per key,
with one equi-join whose sides are each at most one row per key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.operators.keys import assign_keys, next_key

OPEN_END = _dt.date(9999, 12, 31)


def _date(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)).cast("date")


def seed(source: DataFrame, key_col: str, order: Sequence[str], as_of: _dt.date | str,
         columns: Sequence[str]) -> DataFrame:
    """Every source row becomes a current version from ``as_of``; keys 1..n."""
    versions = source.select(*columns).withColumns(
        {"effective_date": _date(as_of), "expiry_date": _date(OPEN_END), "is_current": F.lit(True)}
    )
    return assign_keys(versions, key_col, order, start=1)


def _summary(source: DataFrame, natural_key: str, tracked: Sequence[str]) -> DataFrame:
    aggs = []
    for c in tracked:
        aggs += [
            F.min(c).alias(f"__min_{c}"),
            F.max(c).alias(f"__max_{c}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"__null_{c}"),
        ]
    return source.groupBy(natural_key).agg(*aggs).withColumn("__in_source", F.lit(True))


def _differs(c: str, null_safe: bool) -> Column:
    """True when some source row of the key differs from this row in ``c``."""
    mn, mx, has_null = F.col(f"__min_{c}"), F.col(f"__max_{c}"), F.col(f"__null_{c}") == 1
    has_value = mn.isNotNull()
    several = has_value & (mn != mx)
    cur = F.col(c)
    strict = cur.isNotNull() & has_value & (several | (cur != mn))
    if not null_safe:
        return strict
    return strict | (cur.isNull() & has_value) | (cur.isNotNull() & has_null)


def expire(dim: DataFrame, source: DataFrame, natural_key: str, tracked: Sequence[str],
           as_of: _dt.date | str, null_safe: bool = False) -> DataFrame:
    """Close current rows that some source row of their key contradicts.

    A tracked column differs when both values are non-NULL and unequal
    (``null_safe``: also NULL against a value). Expired rows get
    ``expiry_date = as_of - 1`` and ``is_current = false``; all else is kept.
    """
    summary = _summary(source, natural_key, tracked)
    joined = dim.join(summary, natural_key, "left")
    changed = F.col("is_current") & F.coalesce(F.col("__in_source"), F.lit(False))
    any_diff = F.lit(False)
    for c in tracked:
        any_diff = any_diff | F.coalesce(_differs(c, null_safe), F.lit(False))
    hit = changed & any_diff
    out = joined.withColumns(
        {
            "expiry_date": F.when(hit, F.date_sub(_date(as_of), 1)).otherwise(F.col("expiry_date")),
            "is_current": F.when(hit, F.lit(False)).otherwise(F.col("is_current")),
        }
    )
    return out.select(*dim.columns)


def insert(expired_dim: DataFrame, source: DataFrame, key_col: str, natural_key: str,
           columns: Sequence[str], order: Sequence[str], as_of: _dt.date | str,
           cheap_inputs: bool = False) -> DataFrame:
    """New current versions for every source row whose key has no current row.

    Keys continue above the largest key of ``expired_dim``. Pass
    ``cheap_inputs`` when both inputs are materialized tables.
    """
    current = expired_dim.filter(F.col("is_current")).select(natural_key).distinct()
    fresh = source.join(current, natural_key, "left_anti").select(*columns)
    versions = fresh.withColumns(
        {"effective_date": _date(as_of), "expiry_date": _date(OPEN_END), "is_current": F.lit(True)}
    )
    return assign_keys(versions, key_col, order, start=next_key(expired_dim, key_col), cheap_input=cheap_inputs)


def as_of(dim: DataFrame, day: _dt.date | str) -> DataFrame:
    """Versions valid on ``day`` (both ends inclusive), whatever ``is_current`` says."""
    d = _date(day)
    return dim.filter((F.col("effective_date") <= d) & (d <= F.col("expiry_date")))


def split_redundant(dim: DataFrame, key_col: str, natural_key: str) -> tuple[DataFrame, DataFrame]:
    """``(versions to keep, versions to remove)`` so that none starts on the same day as another or ends before it starts.

    Of the versions of a key that start on one day, the one that lasts longest
    stays, then the one with the smallest surrogate key.
    """
    lasting = F.col("expiry_date") >= F.col("effective_date")
    order = Window.partitionBy(natural_key, "effective_date").orderBy(F.desc("expiry_date"), key_col)
    ranked = dim.withColumn("__nth", F.when(lasting, F.row_number().over(order)))  # inverted ones come last in their order
    return ranked.filter("__nth = 1").drop("__nth"), ranked.filter("__nth is null or __nth > 1").drop("__nth")


def close_overlaps(dim: DataFrame, natural_key: str) -> DataFrame:
    """End every version before the next one of its key starts; exactly the open-ended ones are current."""
    following = F.lead("effective_date").over(Window.partitionBy(natural_key).orderBy("effective_date"))
    closed = dim.withColumn("expiry_date", F.least("expiry_date", F.date_sub(following, 1)))
    return closed.withColumn("is_current", F.col("expiry_date") == _date(OPEN_END)).select(*dim.columns)


def integrity_issues(dim: DataFrame, natural_key: str) -> DataFrame:
    """One row per (key, issue) breaking Type 2 rules, with the rows involved.

    Issues: ``multiple_current``, ``no_current``, ``inverted_interval`` and
    ``overlap`` (non-inverted rows sharing a day with another such row).
    Overlap is found in one ordered pass per key: a row overlaps an earlier
    one when the latest expiry before it reaches its start, and a later one
    when the next start falls on or before its expiry. No pairs are formed.
    """
    per_key = dim.groupBy(natural_key).agg(
        F.sum(F.col("is_current").cast("int")).alias("current_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.sum((F.col("expiry_date") < F.col("effective_date")).cast("int")).alias("inverted_rows"),
    )
    valid = dim.filter(F.col("expiry_date") >= F.col("effective_date"))
    order = Window.partitionBy(natural_key).orderBy("effective_date", "expiry_date", *[c for c in dim.columns if c not in (natural_key, "effective_date", "expiry_date")])
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = valid.select(
        natural_key,
        (
            F.coalesce(F.max("expiry_date").over(earlier) >= F.col("effective_date"), F.lit(False))
            | F.coalesce(F.lead("effective_date").over(order) <= F.col("expiry_date"), F.lit(False))
        ).alias("overlaps"),
    )
    overlaps = flagged.filter("overlaps").groupBy(natural_key).agg(F.count(F.lit(1)).alias("row_count"))
    issues = per_key.select(
        natural_key,
        F.explode(
            F.array(
                F.struct(F.lit("multiple_current").alias("issue"),
                         F.when(F.col("current_rows") > 1, F.col("current_rows")).alias("row_count")),
                F.struct(F.lit("no_current").alias("issue"),
                         F.when(F.col("current_rows") == 0, F.col("all_rows")).alias("row_count")),
                F.struct(F.lit("inverted_interval").alias("issue"),
                         F.when(F.col("inverted_rows") > 0, F.col("inverted_rows")).alias("row_count")),
            )
        ).alias("i"),
    ).select(natural_key, "i.issue", F.col("i.row_count").cast("bigint").alias("row_count"))
    issues = issues.filter(F.col("row_count").isNotNull())
    overlap_rows = overlaps.select(natural_key, F.lit("overlap").alias("issue"), F.col("row_count").cast("bigint"))
    return issues.unionByName(overlap_rows)


def new_versions_by_period(tuples: DataFrame, natural_key: str, period: str, tracked: Sequence[str],
                           previous_col: str) -> DataFrame:
    """Distinct tuples not present in the key's nearest earlier period.

    ``previous_col`` names that period; a key's first period yields nothing.
    Tracked values compare NULL-safely.
    """
    distinct = tuples.select(natural_key, period, *tracked).distinct()
    w = Window.partitionBy(natural_key).orderBy(period)
    periods = distinct.select(natural_key, period).distinct().withColumn(previous_col, F.lag(period).over(w))
    with_prev = distinct.join(periods.filter(F.col(previous_col).isNotNull()), [natural_key, period])
    t = with_prev.alias("t")
    p = distinct.alias("p")
    cond = (F.col(f"t.{natural_key}") == F.col(f"p.{natural_key}")) & (F.col(f"t.{previous_col}") == F.col(f"p.{period}"))
    for c in tracked:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}"))
    return t.join(p, cond, "left_anti").select(natural_key, period, *tracked, previous_col)
