"""Helpers shared by the document operators."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import rxledger
from rxledger.config import new_run_dir

# The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
# Keys broadcast with one row each, at most.
FREQUENT_KEYS = 1000
# Counters of the sketch that finds them. A key on more than about 4/TRACKED_KEYS of all rows is always found.
TRACKED_KEYS = 20_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    Cuts the lineage, so that a lost executor costs a re-read instead of a
    recomputation, and gives Spark real sizes to plan the next join with.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def ship_package(spark: SparkSession) -> None:
    """Give executors this package, which their Python functions import; once per application."""
    sc = spark.sparkContext
    if any(path.endswith("/rxledger.zip") for path in sc.listFiles):
        return
    package = os.path.dirname(os.path.abspath(rxledger.__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp()), "rxledger")
    sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def with_first(rows: DataFrame, key: str, first: Column) -> DataFrame:
    """Add the key's smallest ``first`` and its number of rows, ``key_rows``, to every row.

    A Misra-Gries style sketch (``approx_top_k``) names the frequent keys. Their
    exact results are summed up on the map side and broadcast, so that their
    rows do not shuffle; those of all other keys do. ``rows`` is read several
    times and should be materialized.
    """
    top = F.expr(f"approx_top_k(`{key}`, {FREQUENT_KEYS}, {TRACKED_KEYS})")
    candidates = rows.select(F.explode(top).alias("top")).select(F.col("top.item").alias(key))
    frequent = materialize(
        rows.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("key_rows"))
        .filter("key_rows > 1"),
        "frequent_keys",
    )
    marked = rows.join(F.broadcast(frequent), key, "left")
    same_key = Window.partitionBy(key)
    rare = (
        marked.filter(F.col("key_rows").isNull())
        .withColumn("first", F.min(first).over(same_key))
        .withColumn("key_rows", F.count(F.lit(1)).over(same_key))
    )
    return marked.filter(F.col("key_rows").isNotNull()).unionByName(rare)


def join_by_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Left join of ``rows`` with one row per key, in which no key crowds a task.

    ``count_col`` of ``per_key`` says how many of ``rows`` a key has. Of the
    most frequent keys, ``FREQUENT_KEYS`` are broadcast, so that their rows
    stay where they are; the others are joined by an ordinary shuffle. ``rows``
    is read twice and should be materialized.
    """
    order = [F.desc(count_col), *keys]
    frequent = materialize(per_key.filter(F.col(count_col) > 1).orderBy(*order).limit(FREQUENT_KEYS), "frequent_keys")
    marked = rows.join(F.broadcast(frequent.select(*keys, F.lit(True).alias("__frequent"))), keys, "left")
    rest = marked.filter(F.col("__frequent").isNull()).drop("__frequent").join(per_key, keys, "left")
    return (
        marked.filter(F.col("__frequent")).drop("__frequent").join(F.broadcast(frequent), keys).select(*rest.columns)
        .unionByName(rest)
    )
