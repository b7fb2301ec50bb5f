"""The warehouse built year by year: against a row-by-row model, across a stop, and after clean-up."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rxledger.operators.layout import Run, published_parts, read_parts, remove_old_runs
from rxledger.plans import yearly
from rxledger.queries import builds, history
from rxledger.sources.catalog import landed_records

from compare import duck


def _versions(spark, tables_dir):
    return history.scd2_replay_years(spark, tables_dir).collect()


def test_claims_carry_the_versions_current_in_their_year(spark, small_dir):
    fact = builds.warehouse_replay(spark, small_dir)
    current = collections.defaultdict(list)
    for row in _versions(spark, small_dir):
        for year in range(2017, 2024):
            if row.effective_date <= dt.date(year + 2, 5, 1) <= row.expiry_date:
                current[row.npi, year].append((row.state, row.specialty))
    claims = duck(small_dir).execute(
        """SELECT CAST(trim(Prscrbr_NPI, ' ') AS BIGINT), data_year, count(*) FROM partd_raw
           WHERE Prscrbr_NPI IS NOT NULL AND trim(Brnd_Name, ' ') <> '' AND trim(Gnrc_Name, ' ') <> '' GROUP BY ALL"""
    ).fetchall()
    expected = collections.Counter()
    for npi, year, n in claims:
        assert current[npi, year]
        for state, specialty in current[npi, year]:
            expected[npi, year, state, specialty] += n
    got = fact.groupBy("npi", "reporting_year", "state", "specialty").count().collect()
    assert {tuple(row)[:4]: row["count"] for row in got} == expected


def test_a_large_year_is_written_by_several_tasks(spark, small_dir, tmp_path):
    one = landed_records(spark, small_dir).filter("data_year = 2017 and Prscrbr_NPI is not null and trim(Gnrc_Name) <> ''").limit(1)
    many = one.drop("Tot_Day_Suply").crossJoin(spark.range(1_200_000).select(F.col("id").cast("string").alias("Tot_Day_Suply")))
    run = yearly.load_year(spark, many, str(tmp_path), 2017)
    part = spark.read.parquet(*run.parts["fct_claims"])
    assert part.count() == 1_200_000
    assert len(part.inputFiles()) >= 3


def test_a_stopped_build_goes_on_after_the_last_published_year(spark, small_dir, tmp_path, monkeypatch):
    raw = landed_records(spark, small_dir)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    yearly.load_years(spark, raw, whole)
    published, publish = [], Run.publish

    def stop_at_the_fourth(run):
        if len(published) == 3:
            raise KeyboardInterrupt
        publish(run)
        published.append(run.run_id)

    monkeypatch.setattr(Run, "publish", stop_at_the_fourth)
    with pytest.raises(KeyboardInterrupt):
        yearly.load_years(spark, raw, parts)
    monkeypatch.setattr(Run, "publish", publish)
    before = published_parts(spark, parts)["fct_claims"]
    assert len(before) == 3
    yearly.load_years(spark, raw, parts)
    assert yearly.load_years(spark, raw, parts) == []
    assert published_parts(spark, parts)["fct_claims"][:3] == before
    rows = [sorted(map(repr, read_parts(spark, published_parts(spark, w)["fct_claims"]).collect())) for w in (whole, parts)]
    assert rows[0] == rows[1] and len(published_parts(spark, parts)["fct_claims"]) == 7


def test_clean_up_keeps_what_recent_runs_use(spark, tmp_path):
    # Runs made up for the test: a table that grows, one that is carried over, and one written anew.
    warehouse, runs, parts = str(tmp_path), [], []
    for i in range(5):
        run = Run(spark, warehouse, "t")
        run.add_part("grows", spark.range(i + 1), parts)
        parts = run.parts["grows"]
        run.write("anew", spark.range(i))
        if i == 1:
            run.write("once", spark.range(7))
            once = run.tables["once"]
        elif i > 1:
            run.carry("once", once)
        run.publish()
        runs.append(run)
    stopped = Run(spark, warehouse, "t")
    stopped.write("anew", spark.range(3))
    for _ in range(2):  # the second clean-up finds nothing more to do
        assert remove_old_runs([*runs, stopped], keep=2) == runs[-2:]
        assert not os.path.exists(stopped.folder)
        assert [os.path.exists(run.path("anew")) for run in runs] == [False, False, False, True, True]
        for run, rows in zip(runs[-2:], (10, 15)):
            assert read_parts(spark, run.parts["grows"]).count() == rows
            assert spark.read.parquet(run.tables["once"]).count() == 7
    with pytest.raises(ValueError):
        remove_old_runs(runs, keep=0)


def test_clean_up_report(spark, small_dir):
    rows = sorted(builds.warehouse_cleanup(spark, small_dir).collect())
    versions = _versions(spark, small_dir)
    known_by = lambda year: sum(row.effective_date <= dt.date(year + 2, 5, 1) for row in versions)
    assert [tuple(row) for row in rows] == [
        (year, year > 2021, known_by(year) if year > 2021 else None) for year in range(2017, 2024)]
