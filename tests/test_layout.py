"""Surrogate keys, clustered layout pruning and all-or-nothing publication."""

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxledger.operators.keys import assign_keys
from rxledger.operators.layout import Run, published_tables, write_clustered
from rxledger.plans import jobs, reports
from rxledger.plans.warehouse import PrescriberModel
from rxledger.sources.catalog import landed_records, read_table


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_keys_follow_the_order_whatever_the_partitioning(spark, parts):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("v")).repartition(parts)
    keyed = assign_keys(df, "k", ["v"], start=10).collect()
    assert sorted((r.v + 10, r.k) for r in keyed) == [(v + 10, v + 10) for v in range(500)]


def _row_groups_touched(path, state, specialty):
    """Row groups the Parquet reader cannot skip for ``state = .. AND specialty = ..``:
    it skips a group when either value lies outside that column's min/max."""
    touched = total = 0
    for f in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(f).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        s_i, p_i = names.index("state"), names.index("specialty")
        for g in range(meta.num_row_groups):
            total += 1
            s, p = meta.row_group(g).column(s_i).statistics, meta.row_group(g).column(p_i).statistics
            if s is None or not s.has_min_max or p is None or not p.has_min_max:
                continue
            if s.min <= state <= s.max and p.min <= specialty <= p.max:
                touched += 1
    return touched, total


def test_clustered_fact_reads_files_in_proportion_to_the_slice(spark, small_dir):
    m = PrescriberModel(spark, small_dir)
    path = tempfile.mkdtemp(prefix="rxledger-test-") + "/fct"
    write_clustered(m.fact_claims, path, ["state", "specialty"], num_files=64)
    fact = spark.read.parquet(path)
    rows = fact.count()
    slices = fact.groupBy("state", "specialty").count().filter(F.col("state").isNotNull()
                                                                & F.col("specialty").isNotNull())
    biggest = slices.orderBy(F.desc("count"), "state", "specialty").first()
    small = slices.filter(F.col("count") * 100 < rows).orderBy(F.desc("count"), "state", "specialty").first()
    for chosen in (biggest, small):
        touched, total = _row_groups_touched(path, chosen.state, chosen.specialty)
        assert total > 20 and touched <= -(-chosen["count"] * total // rows) + 2
    touched, total = _row_groups_touched(path, small.state, small.specialty)
    assert touched / total < 0.05
    plan = reports.slice_totals(fact, small.state, small.specialty)._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(state), IsNotNull(specialty), EqualTo(state," in plan
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, m.fact_claims.collect()))


def test_failed_refresh_publishes_nothing(spark, small_dir):
    warehouse = tempfile.mkdtemp(prefix="rxledger-test-")
    raw = landed_records(spark, small_dir)
    jobs.full_build(spark, raw, warehouse, quality_log=read_table(spark, small_dir, "dq_results"))
    before = published_tables(spark, warehouse)
    dim_before = sorted(map(tuple, spark.read.parquet(before["dim_provider"]).collect()))
    bad = raw.withColumn("Prscrbr_NPI", F.when(F.col("src_line") == 2, F.lit("x")).otherwise(F.col("Prscrbr_NPI")))
    with pytest.raises(PySparkException):
        jobs.refresh(spark, bad, warehouse, 2023, "2025-05-01")
    assert published_tables(spark, warehouse) == before
    assert sorted(map(tuple, spark.read.parquet(before["dim_provider"]).collect())) == dim_before
    jobs.refresh(spark, raw, warehouse, 2023, "2025-05-01")
    after = published_tables(spark, warehouse)
    assert after["dim_provider"] != before["dim_provider"] and after["fct_claims"] == before["fct_claims"]


def test_run_is_invisible_until_published(spark):
    warehouse = tempfile.mkdtemp(prefix="rxledger-test-")
    run = Run(spark, warehouse, "job")
    run.write("t", spark.range(3))
    assert published_tables(spark, warehouse) == {}
    run.publish()
    assert set(published_tables(spark, warehouse)) == {"t"}


def test_null_safe_drug_lookup_keeps_claims_with_a_missing_name(spark, small_dir):
    from rxledger.plans import model

    m = PrescriberModel(spark, small_dir)
    strict = model.build_fact(m.stage_claims, m.dim_drug, m.dim_provider).count()
    kept = model.build_fact(m.stage_claims, m.dim_drug, m.dim_provider, null_safe=True)
    missing = m.stage_claims.filter(F.col("drug_name").isNull() | F.col("generic_name").isNull())
    lost = missing.join(m.dim_provider.select("npi"), "npi").count()
    assert kept.count() == strict + lost and lost > 0
    assert kept.filter(F.col("drug_key").isNull()).count() == 0


def test_a_hot_slice_is_spread_over_many_files(spark):
    # One (state, specialty) pair holds most rows, made up for the test.
    hot = spark.range(20000).select(F.lit("CA").alias("state"), F.lit("Internal Medicine").alias("specialty"),
                                    F.col("id").alias("npi"))
    cold = spark.range(2000).select(F.lit("NY").alias("state"), (F.col("id") % 7).cast("string").alias("specialty"),
                                    F.col("id").alias("npi"))
    path = tempfile.mkdtemp(prefix="rxledger-test-") + "/t"
    write_clustered(hot.unionByName(cold), path, ["state", "specialty"], num_files=16)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/*.parquet")]
    assert sum(sizes) == 22000 and len(sizes) >= 10 and max(sizes) < 5000


def test_salted_fact_join_equals_the_plain_join(spark, small_dir):
    from rxledger.operators.joins import salted_join
    from rxledger.plans import model

    m = PrescriberModel(spark, small_dir)
    plain = sorted(map(tuple, m.fact_claims.collect()))
    salted = model.build_fact(m.stage_claims, m.dim_drug, m.dim_provider, salt_buckets=7)
    assert sorted(map(tuple, salted.collect())) == plain
    # one key holding most rows, made up for the test
    big = spark.range(5000).select(F.lit(0).cast("bigint").alias("k"), F.lit(1).alias("v"))
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k bigint, s string")
    got = salted_join(big, small, "k", 8)
    assert got.count() == 10000 and got.filter("s = 'c'").count() == 0
    per_task = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1
