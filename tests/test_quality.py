"""Quality checks: thresholds, empty input and the scorecard's tie rules.

Log rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from rxledger.operators import quality


def _ids(spark, n, nulls):
    return spark.range(n).select(F.when(F.col("id") < nulls, None).otherwise(F.col("id")).alias("npi"))


def _one(df):
    r = df.collect()[0]
    return r.records_checked, r.records_failed, None if r.failure_rate_pct is None else str(r.failure_rate_pct), r.status


def test_null_rate_uses_the_unrounded_rate(spark):
    assert _one(quality.null_rate(_ids(spark, 100, 1), "npi", "c", "staging")) == (100, 1, "1.00", "FAIL")
    assert _one(quality.null_rate(_ids(spark, 25000, 249), "npi", "c", "staging")) == (25000, 249, "1.00", "PASS")


def test_empty_input_fails(spark):
    empty = _ids(spark, 0, 0)
    assert _one(quality.null_rate(empty, "npi", "c", "staging")) == (0, None, None, "FAIL")
    assert _one(quality.no_violations(empty, F.col("npi") < 0, "c", "fact")) == (0, None, None, "FAIL")


def test_reconciliation_tolerance(spark):
    assert _one(quality.reconcile(spark.range(1999), spark.range(1000), "r", "staging"))[3] == "PASS"
    assert _one(quality.reconcile(spark.range(2000), spark.range(1000), "r", "staging"))[3] == "WARN"
    assert _one(quality.reconcile(spark.range(0), spark.range(0), "r", "staging")) == (0, 0, None, "PASS")


def test_scorecard_picks_latest_then_most_severe(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", "staging", 10, 1, None, "FAIL", t1), ("a", "staging", 10, 0, None, "PASS", t2),
            ("b", "fact", 10, 0, None, "PASS", t2), ("b", "fact", 10, 1, None, "WARN", t2),
            ("B", "raw", 5, None, None, "FAIL", t1), ("B", "raw", 5, 2, None, "FAIL", t1)]
    log = spark.createDataFrame(rows, "check_name string, layer string, records_checked bigint, records_failed bigint, "
                                      "failure_rate_pct decimal(18,2), status string, checked_at timestamp")
    got = {r.check_name: (r.status, r.records_failed) for r in quality.scorecard(log).collect()}
    assert got == {"a": ("PASS", 0), "b": ("WARN", 1), "B": ("FAIL", None)}
