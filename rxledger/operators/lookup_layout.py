"""A table layout that serves filters on several columns alike.

Sorting on several columns helps the first one only. Here every column gives
each row a number that says how far up its values the row stands. The bits of
these numbers are interleaved, which makes a curve through all columns at once,
and the rows are written in its order. A row group then covers a narrow range
of every column, so that Parquet statistics let a filter on any of them skip most.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
GROUPS_PER_FILE = 4


def _cuts(rows: DataFrame, keys: Sequence[str], bits: int, sample_rows: int) -> dict[str, list]:
    """Up to ``2^bits - 1`` ascending values of each key that part a sample of the rows evenly.

    The sample holds the rows with the smallest hashes, so equal tables give
    equal layouts. Only the layout depends on it, never the rows.
    """
    order = F.xxhash64(*rows.columns)
    sample = rows.select(*keys, order.alias("__order")).orderBy("__order").limit(sample_rows).collect()
    out = {}
    for key in keys:
        values = sorted(row[key] for row in sample if row[key] is not None)
        out[key] = [values[len(values) * i // 2**bits] for i in range(1, 2**bits)] if values else []
    return out


def _step(key: str, cuts: list, bits: int) -> Column:
    """How many cuts lie below the row's value, found by halving; rows without a value come last."""

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        # Equal cuts belong to one frequent value: all its rows take the first of their steps.
        first = bisect_left(cuts, cuts[middle], low, middle)
        return F.when(F.col(key) > F.lit(cuts[middle]), between(middle + 1, high)).otherwise(between(low, first))

    return F.when(F.col(key).isNull(), F.lit(2**bits - 1)).otherwise(between(0, len(cuts)))


def _interleaved(steps: Sequence[Column], bits: int) -> Column:
    """The bits of all steps in turn, highest first."""
    position = F.lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for step in steps:
            position = F.shiftleft(position, 1).bitwiseOR(F.shiftright(step, bit).bitwiseAND(F.lit(1)).cast("bigint"))
    return position


def write_for_lookups(df: DataFrame, path: str, keys: Sequence[str], rows_per_group: int = 1_000_000,
                      min_groups: int = 128, sample_rows: int = SAMPLE_ROWS) -> None:
    """Write ``df`` so that a filter on any one of ``keys`` skips most row groups.

    Row groups have ``rows_per_group`` rows, fewer where the table would have
    less than ``min_groups`` of them. A hash of the row breaks ties on the
    curve, so that a frequent combination spreads over files. ``df`` is read
    several times and should be materialized.
    """
    rows = df.count()
    groups = max(min_groups, ceil(rows / rows_per_group))
    bits = ceil(log2(groups) / len(keys)) + 1
    cuts = _cuts(df, keys, bits, sample_rows)
    steps = {f"__step_{key}": _step(key, cuts[key], bits) for key in keys}
    placed = df.withColumns(steps).select(
        *df.columns, _interleaved([F.col(step) for step in steps], bits).alias("__position"), F.xxhash64(*df.columns).alias("__spread")
    )
    (
        placed.repartitionByRange(ceil(groups / GROUPS_PER_FILE), "__position", "__spread")
        .sortWithinPartitions("__position", "__spread")
        .select(*df.columns)
        .write.option("parquet.block.row.count.limit", max(1, ceil(rows / groups)))
        .parquet(path)
    )
