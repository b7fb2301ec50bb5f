"""Ranking, latest-row selection and ordered pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_dense(df: DataFrame, group: Sequence[str], measure: str, n: int, rank_col: str) -> DataFrame:
    """Rows whose dense rank within ``group`` by ``measure`` descending is <= n.

    Ties share a rank and are all kept, so a group may return more than
    ``n`` rows. Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so each group ships only its leading ranks.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], largest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the largest (or smallest) ``order`` tuple.

    ``order`` expressions are compared left to right; the row's other
    columns break remaining ties. Implemented as ``max``/``min`` over a
    struct, a partial aggregate, so a hot key is reduced map-side instead of
    being gathered into one task.
    """
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    pick = F.max if largest else F.min
    best = df.groupBy(*key).agg(pick(packed).alias("__best"))
    return best.select(*key, *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first in ``order``, for keys that hold few rows each.

    One shuffle and one sort. Where keys repeat often, :func:`latest_per_key`
    reduces them before the shuffle instead.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("__place", place).filter("__place = 1").drop("__place")


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, no full sort)."""
    return df.orderBy(*order).limit(n)


def groups_over(df: DataFrame, group: Sequence[str], n: int, count_col: str) -> DataFrame:
    """Groups with more than ``n`` rows, with their row count."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > n)
