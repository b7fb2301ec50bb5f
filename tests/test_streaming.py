"""Streaming jobs: two arrival waves with a restart in between.

Landed records and log rows here are made up for the tests.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rxledger.operators import quality
from rxledger.plans import reports
from rxledger.plans.warehouse import PrescriberModel
from rxledger.sources.catalog import LANDING_COLUMNS
from rxledger.streaming import jobs
from rxledger.streaming.common import overwrite_each_batch, read_maintained

SCHEMA = ", ".join(f"{c} string" for c in LANDING_COLUMNS) + \
    ", src_file string, src_line bigint, data_year int, loaded_at timestamp"


def _record(npi, cost, when, line):
    values = {c: None for c in LANDING_COLUMNS}
    values.update(Prscrbr_NPI=npi, Tot_Drug_Cst=cost, Brnd_Name="X")
    return tuple(values[c] for c in LANDING_COLUMNS) + ("f.csv", line, 2024, when)


def test_load_day_counters_survive_a_restart(spark):
    day1, day2 = dt.datetime(2025, 1, 1, 23, 59), dt.datetime(2025, 1, 2, 0, 1)
    wave1 = [_record("1", "-5", day1, 1), _record(None, "3", day1, 2), _record("2", " -1e2 ", day2, 3)]
    wave2 = [_record("3", "-$4", day2, 4), _record("4", "-0", day1, 5), _record("5", "-2\t", day1, 6),
             _record(None, None, day1, 7)]
    base = tempfile.mkdtemp(prefix="rxledger-test-")
    arrivals, out, chk = f"{base}/in", f"{base}/out", f"{base}/chk"
    for wave in (wave1, wave2):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        result = jobs.dq_stream_checks(spark, arrivals, spark.read.parquet(arrivals).schema, out, chk)
    got = {r.load_date: (r.rows_loaded, r.null_npi_rows, r.negative_cost_rows) for r in result.collect()}
    assert got == {dt.date(2025, 1, 1): (5, 2, 1), dt.date(2025, 1, 2): (2, 0, 1)}


def test_scorecard_stream_never_lets_a_late_old_row_win(spark):
    schema = ("check_name string, layer string, records_checked bigint, records_failed bigint, "
              "failure_rate_pct decimal(18,2), status string, checked_at timestamp")
    new = [("a", "staging", 10, 0, None, "PASS", dt.datetime(2024, 5, 1))]
    old = [("a", "staging", 10, 5, None, "FAIL", dt.datetime(2024, 4, 1))]
    base = tempfile.mkdtemp(prefix="rxledger-test-")
    for rows in (new, old):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/in")
        card = jobs.scorecard_stream(spark, f"{base}/in", spark.read.parquet(f"{base}/in").schema,
                                     f"{base}/out", f"{base}/chk")
    assert [(r.status, r.records_failed) for r in card.collect()] == [("PASS", 0)]
    assert quality.scorecard(spark.read.parquet(f"{base}/in")).first().status == "PASS"


def test_uncommitted_batches_stay_invisible(spark):
    path = tempfile.mkdtemp(prefix="rxledger-test-") + "/t"
    write = overwrite_each_batch(path)
    write(spark.range(3), 0)
    spark.range(99).write.parquet(f"{path}/batches/batch_id=1")
    assert read_maintained(spark, path).count() == 3
    write(spark.range(5).withColumn("id", F.col("id")), 1)
    assert read_maintained(spark, path).count() == 5


def test_ingest_stream_loads_each_line_once_across_a_restart(spark):
    header = ",".join(LANDING_COLUMNS)
    good = ",".join(["1"] + ["x"] * 21)
    waves = [
        [("a.csv", 1, header), ("a.csv", 2, good), ("a.csv", 3, good + ",extra")],
        [("b.csv", 1, header), ("b.csv", 2, good), ("b.csv", 3, good), ("b.csv", 4, "")],
    ]
    base = tempfile.mkdtemp(prefix="rxledger-test-")
    schema = "src_file string, line_no bigint, line string"
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(f"{base}/in")
        records = jobs.ingest_stream(spark, f"{base}/in", spark.read.parquet(f"{base}/in").schema,
                                     f"{base}/out", f"{base}/chk")
    assert sorted((r.src_file, r.line_no) for r in records.collect()) == [("a.csv", 2), ("b.csv", 2), ("b.csv", 3)]
    rejected = spark.read.parquet(f"{base}/out/rejected_lines").collect()
    assert [(r.src_file, r.line_no) for r in rejected] == [("a.csv", 3)]


def test_fact_and_yearly_volume_streams_go_on_after_a_restart(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/partd_raw.parquet")
    model = PrescriberModel(spark, small_dir)
    base = tempfile.mkdtemp(prefix="rxledger-test-")
    for name in ("dim_drug", "dim_provider"):
        getattr(model, name).write.parquet(f"{base}/{name}")
    drugs, providers = (spark.read.parquet(f"{base}/{name}") for name in ("dim_drug", "dim_provider"))
    results = {}
    for early in (True, False):  # late years arrive after the first run has stopped
        raw.filter((F.col("data_year") < 2021) == early).write.mode("append").parquet(f"{base}/in")
        for job in (jobs.fact_stream_append, jobs.yoy_stream):
            out = f"{base}/{job.__name__}"
            results[job] = job(spark, f"{base}/in", raw.schema, drugs, providers, out, f"{out}_checkpoint")
    fact = model.fact_claims
    expected = {jobs.fact_stream_append: fact, jobs.yoy_stream: reports.yoy_volume(fact, model.dim_drug)}
    for job, df in results.items():
        assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, map(tuple, expected[job].collect())))
