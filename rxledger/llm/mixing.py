"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Among
all rates that give each source its target number of words, the ones closest
to "take everything once" in relative entropy are ``exp(lambda * size)``, cut
at the largest number of copies allowed. Newton steps find the multiplier
``lambda`` of every source at once; each step is one distributed sum over the
sizes. Rates then become whole copies, and what rounding leaves over is
passed from longer to shorter documents, so that it nearly vanishes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.common import WORD, materialize, whole_text

# Documents whose copies are rounded together.
ROUNDING_BLOCK = 256
TOLERANCE = 1e-7
MAX_STEPS = 60


def _same(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    renamed = right.withColumnRenamed("source", "__source")
    return left.join(renamed, left["source"].eqNullSafe(renamed["__source"]), how).drop("__source")


def source_targets(totals: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``max_copies`` times its
    source's size; the excess is shared again by weight among the others.
    The windows read one row per source, never documents.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighted = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), position))
        .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("level", F.col("most") / F.col("weight"))
    )
    # Below the water level, sources are full. Going up by level, the first source that the
    # rest of the total does not fill sets the share per unit of weight for all that remain.
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = rest / F.sum("weight").over(onwards)
    first_open = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share")))
    levelled = weighted.withColumn("share", share).withColumn("water", first_open.over(everything)["share"])
    target = F.least("most", F.coalesce(F.col("water") * F.col("weight"), F.col("most")))
    return levelled.withColumn("target", target).drop("weight", "most", "level", "share", "water")


def _rate(max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")))


def balance(sizes: DataFrame, totals: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's multiplier ``tilt`` to ``totals`` by safeguarded Newton steps.

    ``sizes`` holds the number of documents ``n`` per ``source`` and ``size``.
    A step that leaves the interval known to hold the solution is replaced by
    the interval's middle.
    """
    reach = F.col("mean_size") / F.col("least_size")
    ratio = F.col("target") / F.col("source_size")
    full = ratio >= max_copies * (1 - 1e-12)
    state = materialize(
        totals.filter("source_size > 0")
        .withColumn("low", F.least(F.lit(0.0), F.log(ratio) * reach))
        .withColumn("high", F.log(F.lit(float(max_copies))) * reach)
        .withColumn("tilt", F.when(full, F.col("high")).otherwise(F.lit(0.0)))
        .withColumn("off", F.when(full, F.lit(0.0)).otherwise(F.lit(1.0))),
        "mix_start",
    )
    words = F.col("n") * F.col("size") * F.col("rate")
    slope = F.when(F.col("rate") < max_copies, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
    for _ in range(MAX_STEPS):
        if state.filter(F.col("off") > TOLERANCE).isEmpty():
            break
        sums = (
            _same(sizes, state.filter(F.col("off") > TOLERANCE).select("source", "tilt", "mean_size"))
            .withColumn("rate", _rate(max_copies))
            .groupBy("source")
            .agg(F.sum(words).alias("taken"), F.sum(slope).alias("slope"))
        )
        below = F.col("taken") < F.col("target")
        low = F.when(below, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(below, F.col("high")).otherwise(F.col("tilt"))
        # Newton on the logarithm of the words taken, which is close to a line.
        newton = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.expr("try_divide(taken, slope)")
        inside = newton.isNotNull() & (newton > low) & (newton < high)
        active = F.col("taken").isNotNull()
        off = F.abs(F.col("taken") / F.col("target") - 1)
        done = off <= TOLERANCE
        step = F.when(inside, newton).otherwise((low + high) / 2)
        state = materialize(
            _same(state, sums, "left").select(
                *totals.columns,
                F.when(active, low).otherwise(F.col("low")).alias("low"),
                F.when(active, high).otherwise(F.col("high")).alias("high"),
                F.when(active & ~done, step).otherwise(F.col("tilt")).alias("tilt"),
                F.when(active, off).otherwise(F.col("off")).alias("off"),
            ),
            "mix_step",
        )
    return state.drop("low", "high", "off")


def _rounded(max_copies: int) -> Column:
    """Whole copies of one block's documents, longest first.

    What one document takes too little or too much is owed to the next.
    """
    zero = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<doc_id:bigint,size:bigint,copies:int>>").alias("docs"))

    def take(state: Column, doc: Column) -> Column:
        wish = doc["rate"] + F.when(doc["size"] > 0, state["owed"] / doc["size"]).otherwise(0.0)
        copies = F.least(F.lit(max_copies), F.greatest(F.lit(0), F.round(wish))).cast("int")
        owed = state["owed"] + (doc["rate"] - copies) * doc["size"]
        taken = F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), copies.alias("copies"))
        return F.struct(owed.alias("owed"), F.concat(state["docs"], F.array(taken)).alias("docs"))

    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("size", "doc_id", "rate"))))
    return F.aggregate(longest_first, zero, take, lambda state: state["docs"])


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from the source, see ``source_targets``),
    ``copies`` and ``taken`` (``copies * size``). The same input always gives
    the same copies. A null text has no words. Documents without words are
    taken once. Null is a source of its own. An empty table gives an empty
    result, and other columns are ignored.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("bigint").alias("size"),
        ),
        "document_sizes",
    )
    sizes = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size_counts")
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.sum("n").alias("n_docs"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
    ).withColumn("mean_size", F.col("source_size") / F.col("n_docs"))
    targets = materialize(source_targets(totals, weights, max_copies), "mix_targets")
    tilts = balance(sizes.filter("size > 0"), targets, max_copies).select("source", "tilt")
    rated = _same(_same(sized, targets), tilts, "left").withColumn(
        "rate", F.when(F.col("size") > 0, _rate(max_copies)).otherwise(1.0)
    )
    blocks = F.ceil(F.col("n_docs") / ROUNDING_BLOCK)
    return (
        rated.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .groupBy("source", "source_size", "target", "block")
        .agg(_rounded(max_copies).alias("docs"))
        .select("source", "source_size", "target", F.inline("docs"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
