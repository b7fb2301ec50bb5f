"""Comparing the distributions of measures between periods, from stored sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch of this size gives shares of values to within about 0.001.
SKETCH_SIZE = 8000
_RANKS = 2000  # distributions are compared at this many quantiles of both


def summarise(rows: DataFrame, measures: Sequence[str], period: str) -> DataFrame:
    """One quantile sketch of each measure and period: ``measure``, the period, ``value_count`` and ``sketch``."""
    sketches = [F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(SKETCH_SIZE)).alias(m) for m in measures]
    per_period = rows.groupBy(period).agg(F.count(F.lit(1)).alias("value_count"), *sketches)
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("sketch")) for m in measures])
    return per_period.select(period, "value_count", F.explode(each).alias("m")).select("m.measure", period, "value_count", "m.sketch")


def drift(summaries: DataFrame, period: str, limit: float) -> DataFrame:
    """Each period's greatest difference from all earlier ones together, in the share of values up to any number.

    ``summaries`` comes from :func:`summarise`. 0 means equal distributions and 1
    means that they have no value in common. Above ``limit`` the status is WARN.
    """
    earlier = summaries.select("measure", F.col(period).alias("__earlier"), F.col("value_count").alias("n"), F.col("sketch").alias("s"))
    merged = (
        summaries.join(earlier, "measure").filter(F.col("__earlier") < F.col(period)).groupBy("measure", period)
        .agg(F.sum("n").cast("bigint").alias("earlier_count"), F.kll_merge_agg_double("s").alias("earlier_sketch"))
    )
    compared = summaries.join(merged, ["measure", period])
    # Values at evenly spaced ranks: how many are at or below a number tells the share of all values that are.
    ranks = F.lit([i / _RANKS for i in range(_RANKS + 1)])

    def marked(sketch: str, mark: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda value: F.struct(value.alias("value"), F.lit(mark).alias("mark")))

    both = F.concat(marked("sketch", 1), marked("earlier_sketch", -1))
    counts = ["measure", period, "value_count", "earlier_count"]
    values = compared.select(*counts, F.explode(both).alias("v")).groupBy(*counts, "v.value").agg(F.sum("v.mark").alias("step"))
    apart = F.sum("step").over(Window.partitionBy("measure", period).orderBy("value"))
    greatest = values.withColumn("apart", F.abs(apart)).groupBy(*counts).agg((F.max("apart") / (_RANKS + 1)).alias("drift"))
    return greatest.withColumn("status", F.when(F.col("drift") > limit, "WARN").otherwise("PASS"))
