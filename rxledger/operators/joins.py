"""Joins that spread a hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on: str | list[str], buckets: int) -> DataFrame:
    """Inner equi-join that splits every key of ``big`` over ``buckets`` tasks.

    Each ``big`` row gets a salt from its position (round robin within its
    partition, so even exact copies of one row spread out); ``small`` is
    repeated once per salt value. A key holding a third of ``big`` is then
    spread over ``buckets`` tasks even without adaptive skew handling, at
    the cost of shuffling ``small`` ``buckets`` times. Whatever salt a row
    gets, it meets exactly one copy of each matching ``small`` row, so the
    result is the same multiset as the plain inner join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salted = big.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(buckets)))
    repeated = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    return salted.join(repeated, [*keys, "__salt"], "inner").drop("__salt")
