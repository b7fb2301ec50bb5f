"""Period-over-period comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.numeric import exact_round_ratio


def period_change(df: DataFrame, key: Sequence[str], period: str, measure: str,
                  previous_col: str, change_col: str, places: int = 2) -> DataFrame:
    """Add the measure of the nearest earlier period present and the % change.

    The previous value comes from the previous row of the key in period
    order, even across gaps. The change is ``100 * (now - prior) / prior``
    rounded half away from zero; NULL when the prior value is NULL or 0.
    Expects one row per (key, period), e.g. after an aggregation.
    """
    w = Window.partitionBy(*key).orderBy(F.col(period).asc())
    with_prev = df.withColumn(previous_col, F.lag(measure).over(w))
    return with_prev.withColumn(
        change_col,
        exact_round_ratio(F.col(measure) - F.col(previous_col), F.col(previous_col), places, scale=100),
    )
