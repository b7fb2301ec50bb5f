"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.config import shared_dir


def _to_least(links: DataFrame) -> DataFrame:
    """Every link with the smallest id that its ``a`` is linked with, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id of its group for every linked id: ``(id, group_id)``.

    ``links`` has columns ``a`` and ``b``. Every id hands its larger neighbours,
    then its smaller ones, to the smallest of them, until each group is a star
    around its smallest id. No step adds links, and the number of rounds grows
    with the logarithm of the longest chain. Ids linked only with themselves are left out.
    """
    shared_dir(links.sparkSession)
    # Links point from the larger to the smaller id.
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_least(larger)
        stars = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .filter("a <> b").distinct().checkpoint()
        )
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        seen = state
