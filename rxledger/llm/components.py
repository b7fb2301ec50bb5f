"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component)``.

    ``links`` has columns ``a`` and ``b``. In each round every id takes the
    smallest label among its neighbours and then that label's own label, so
    that the distance covered about doubles. Only the number of changed labels
    reaches the driver. Before that, all ids that a larger one is linked with
    are linked with the smallest of them instead, which leaves few links of
    those that say the same.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    least = ordered.groupBy("b").agg(F.min("a").alias("least"))
    stars = ordered.join(least, "b").filter("a <> least").select("least", "a").distinct()
    thinned = materialize(stars.unionByName(least.select("least", F.col("b").alias("a"))).toDF("a", "b"), "links")
    both = materialize(
        thinned.unionByName(thinned.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        .select("id", F.least("id", "least").alias("component")),
        "components",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        of_label = labels.select(F.col("id").alias("lower"), F.col("component").alias("root"))
        following = materialize(
            lower.join(of_label, "lower", "left").select(
                "id", F.least("lower", "root").alias("component"), (F.least("lower", "root") < F.col("component")).alias("changed")
            ),
            "components",
        )
        labels = following.select("id", "component")
        if following.filter("changed").isEmpty():
            return labels
