"""Surrogate keys without a single-task global window.

Rows are range-partitioned and sorted on the requested order, numbered
inside each partition, and the numbering is frozen with a reliable
checkpoint. Per-partition row counts (one number per partition, bounded by
the partition count) give each partition its offset, so keys follow the
global order ``start, start+1, ...`` while every step stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.config import shared_dir

_ROW_ID = "__row_id"
_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _ordering(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def assign_keys(df: DataFrame, key_col: str, order: Sequence[str | Column], start: int = 1,
                cheap_input: bool = False) -> DataFrame:
    """Add ``key_col`` numbering the rows ``start..start+n-1`` in ``order``.

    ``order`` should make rows distinct for fully deterministic keys; ties
    still get distinct keys. The key column is placed first.

    Range partitioning samples its input in a separate job, so an expensive
    input (a full scan and parse) is materialized first; ``cheap_input``
    skips that when ``df`` is derived from already materialized tables.
    """
    shared_dir(df.sparkSession)
    ordering = _ordering(order)
    rows = df if cheap_input else df.checkpoint(eager=True)
    numbered = (
        rows.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ROW_ID), _POSITION_BITS))
        .withColumn(_POS, F.col(_ROW_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop(_ROW_ID)
        .checkpoint(eager=True)
    )
    # One count per partition (bounded by the partition count, not the data)
    # turned into each partition's offset on the driver.
    counts = dict(numbered.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_PART).cast("int") + 1) if offsets else F.lit(0)
    keyed = numbered.withColumn(key_col, (F.lit(start) + offset + F.col(_POS)).cast("bigint"))
    return keyed.select(key_col, *[c for c in df.columns if c != key_col])


def next_key(df: DataFrame, key_col: str) -> int:
    """One more than the largest key in ``df`` (1 when empty)."""
    top = df.agg(F.max(key_col)).first()[0]
    return 1 if top is None else int(top) + 1
