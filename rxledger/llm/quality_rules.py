"""Quality rules whose cutoffs are certified on labelled documents.

Each rule is a rate computed from a document's text, high for junk. A cutoff
is used only if labelled clean documents prove, by an exact binomial bound,
that it rejects no more than an agreed share of clean documents. This is
shown for every stratum (language) on its own, with the error probability
divided over all rules and strata. A rule that cannot be proven safe for a
stratum rejects nothing there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.common import SPACE, materialize, whole_text

# The rules, with the cutoffs tried from the most lenient to the strictest.
CUTOFFS = {
    "symbol_rate": (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05),
    "shout_rate": (2.0, 1.5, 1.0, 0.7, 0.5, 0.3),
    "repeat_rate": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    "repeat_line_rate": (0.8, 0.6, 0.5, 0.4, 0.3),
}
# Share of a stratum's clean documents that all rules together may reject.
FALSE_REJECTION = 0.05
# Probability that any of the guarantees is wrong.
RISK = 0.05
# Texts with fewer words, or with more than this share of repeated words, fail whatever the labels say.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: words in a three-word window that occurs at least twice.

    Texts whose windows all have different hashes have none. For the others,
    windows are sorted by their whole hash and position. In that order,
    equal windows are neighbours; their words are compared, so that a chance
    agreement of two hashes does not count. The repeated positions, in text
    order, then cover up to three words each.
    """
    words, hashes, placed = F.col("words"), F.col("__hashes"), F.col("__placed")
    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    starts = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    neighbours = F.filter(
        F.transform(placed, lambda x, i: F.when((i < F.size(placed) - 1) & (x["hash"] == placed[i + 1]["hash"]), i)), lambda i: i.isNotNull()
    )
    pairs = F.transform(neighbours, lambda i: F.array(placed[i]["at"], placed[i + 1]["at"]))
    equal = F.filter(pairs, lambda p: F.slice(words, p[0] + 1, 3) == F.slice(words, p[1] + 1, 3))
    covered = F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(equal))),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda state, at: F.struct(
            (state["words"] + F.least(F.lit(3), at - state["last"])).alias("words"), at.alias("last")
        ),
        lambda state: state["words"],
    )
    in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Columns of their own are computed once.
    return (
        df.withColumn("__hashes", F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))
        .withColumn("__repeats", F.size(F.array_distinct(hashes)) < F.size(hashes))
        .withColumn("__placed", F.when(F.col("__repeats"), in_order).otherwise(none))
        .withColumn("n_repeat_words", F.when(F.size(placed) > 0, covered).otherwise(0).cast("bigint"))
        .drop("__hashes", "__repeats", "__placed")
    )


def text_measures(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """Counts of each text, in one pass: words, their characters, symbols, shouts, repeated lines and words."""
    text = F.col("__text")
    spaces = F.lit(" \t\n\x0b\f\r")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, spaces) != "")
    trimmed = F.btrim(text, spaces)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    counted = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"), whole_text(text_col).alias("__text"))
        .withColumn("word_chars", (F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).cast("bigint"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"))
        .withColumn("n_shouts", F.regexp_count(text, F.lit("!")).cast("bigint"))
        .withColumn("__lines", lines)
        .withColumn("n_lines", F.size("__lines").cast("bigint"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("__lines")))
        .withColumn("words", words)
        .withColumn("n_words", F.size("words").cast("bigint"))
        .drop("__text", "__lines")
    )
    return _with_repeated_words(counted).drop("words")


def _rates(measures: DataFrame) -> DataFrame:
    """Add one column per rule of ``CUTOFFS``; 0 for texts without words."""
    rate = lambda part, whole: F.coalesce(F.expr(f"try_divide({part}, {whole})"), F.lit(0.0))
    return measures.withColumns({
        "symbol_rate": rate("n_symbols", "word_chars"),
        "shout_rate": rate("n_shouts", "n_words"),
        "repeat_rate": rate("n_repeat_words", "n_words"),
        "repeat_line_rate": rate("n_dup_lines", "n_lines"),
    })


def _log_factorial(n: Column) -> Column:
    """``log(n!)`` by Stirling's series at ``n + 9``, exact to about 12 digits."""
    y = n + 9.0
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    shift = F.log(n + 1.0)
    for i in range(2, 9):
        shift = shift + F.log(n + float(i))
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials of chance ``p``.

    Summed downwards from ``k``, where terms shrink; terms far below the
    leading one are too small to count. At or above the mean, where no cutoff
    can be certified, 1 is returned.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 60).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(first.alias("term"), F.lit(0.0).alias("sum")),
        lambda state, j: F.struct(
            (state["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
            (state["sum"] + state["term"]).alias("sum"),
        ),
        lambda state: state["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(total, F.lit(1.0)))


def certified_cutoffs(
    clean: DataFrame, false_rejection: float = FALSE_REJECTION, risk: float = RISK
) -> DataFrame:
    """The strictest safe cutoff of each rule: one row per ``stratum``, one column per rule.

    ``clean`` holds the rule columns of labelled clean documents. Cutoffs are
    tried from lenient to strict and the first failure ends the trial, so
    trying several costs no extra risk (fixed-sequence testing). Over rules
    and strata, ``risk`` and ``false_rejection`` are divided evenly. Null
    means that no cutoff could be certified.
    """
    trials = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cutoff).alias("cutoff"),
                 (F.col(rule) > cutoff).cast("bigint").alias("hit"))
        for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs)
    ])
    counts = (
        clean.select("stratum", F.inline(trials))
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"))
    )
    strata = F.size(F.collect_set(F.coalesce(F.col("stratum"), F.lit(""))).over(Window.partitionBy()))
    share = false_rejection / len(CUTOFFS)
    safe = binomial_tail(F.col("hits"), F.col("n"), share) <= risk / len(CUTOFFS) / F.col("strata")
    lenient_first = Window.partitionBy("stratum", "rule").orderBy("step")
    passed = counts.withColumn("strata", strata).withColumn("safe", F.min(safe).over(lenient_first))
    return passed.groupBy("stratum").agg(*[
        F.min(F.when((F.col("rule") == rule) & F.col("safe"), F.col("cutoff"))).alias(f"max_{rule}") for rule in CUTOFFS
    ])


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    quality_col: str = "quality",
) -> DataFrame:
    """Judge every document by the fixed rules and the certified cutoffs; one row per document.

    ``labels`` names documents (``id_col``) that people judged: ``quality_col``
    is 1 for clean ones. Returns ``doc_id``, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too short, or mostly repeated words), ``kept`` and
    ``failed_rules``. A null text counts as empty and so fails. Documents of
    a stratum without labels, null included, are judged by the fixed rules
    alone. Other columns are ignored, and an empty table gives an empty result.
    """
    measures = materialize(_rates(text_measures(docs, id_col, text_col, stratum_col)), "text_measures")
    clean = labels.filter(F.col(quality_col) == 1).select(F.col(id_col).alias("doc_id")).distinct()
    cutoffs = materialize(certified_cutoffs(measures.join(clean, "doc_id", "left_semi")), "certified_cutoffs")
    limits = cutoffs.withColumnRenamed("stratum", "__stratum")
    judged = measures.join(limits, measures["stratum"].eqNullSafe(limits["__stratum"]), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(rule) > F.col(f"max_{rule}"), F.lit(rule)) for rule in CUTOFFS]))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
    )
