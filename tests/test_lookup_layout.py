import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rxledger.operators.lookup_layout import write_for_lookups
from rxledger.queries import layout, model


def share_read(path, column, values):
    """Share of row groups whose range holds a value, averaged over ``values``."""
    ranges = []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        place = meta.schema.names.index(column)
        ranges += [meta.row_group(g).column(place).statistics for g in range(meta.num_row_groups)]
    assert len(ranges) >= 100
    return sum(r.has_min_max and r.min <= v <= r.max for v in values for r in ranges) / len(ranges) / len(values)


def test_each_filter_alone_skips_most_row_groups(spark, small_dir):
    written = layout.lookup_layout(spark, small_dir)
    path = written.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    for column in layout.LOOKUP_KEYS:
        values = [row[0] for row in written.select(column).distinct().collect() if row[0] is not None]
        assert share_read(path, column, values) < 0.5
    drugs = model.dim_drug(spark, small_dir)
    fact = model.fact_claims(spark, small_dir).join(drugs, "drug_key").select(*written.columns)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, fact.collect()))


def test_frequent_missing_and_repeated_values(spark, tmp_path):
    table = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("a"),
        F.lit(None).cast("string").alias("b"), F.lit("same").alias("c"))
    table = table.unionByName(table)
    write_for_lookups(table, f"{tmp_path}/t", ["a", "b", "c"])
    written = spark.read.parquet(f"{tmp_path}/t")
    assert sorted(map(repr, written.collect())) == sorted(map(repr, table.collect()))
    assert share_read(f"{tmp_path}/t", "a", range(1, 6000, 300)) < 0.5
    write_for_lookups(table.limit(0), f"{tmp_path}/none", ["a"])
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
