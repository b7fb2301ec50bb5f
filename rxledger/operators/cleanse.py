"""Row filters and column updates used while cleansing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL, tested on the values as they are."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column | object]) -> DataFrame:
    """Overwrite columns on the rows matching ``condition``; others unchanged.

    The result is a new DataFrame (a snapshot to write), never an in-place
    change of the stored table.
    """
    updates = {
        name: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(name))
        for name, v in values.items()
    }
    return df.withColumns(updates)


def nullify(df: DataFrame, columns: Iterable[str], tokens: Iterable[str]) -> DataFrame:
    """Turn each listed column to NULL where its exact text is one of ``tokens``."""
    tokens = tuple(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in columns})
