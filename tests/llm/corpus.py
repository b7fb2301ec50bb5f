"""Small document tables for the tests."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    # A column of no meaning whose name an operator uses inside.
    T.StructField("size", T.StringType()),
])


def documents(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: "en"):
    """One document per text, numbered from 0, in several partitions."""
    rows = [(i, text, lang(i), source(i), "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def prose(rng, n, words=2000):
    """Invented text of ``n`` words drawn from ``words`` different ones."""
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))
