"""Tables kept right over time: as-of lookups, repaired history, running reports, changes and drift."""

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.operators import drift, scd
from rxledger.operators.changes import apply_changes, row_changes
from rxledger.plans import model, running_report, staging
from rxledger.queries import builds, history, ingest, quality, reports
from rxledger.queries import model as model_queries
from rxledger.sources import landing
from rxledger.sources.catalog import LANDING_COLUMNS, landed_records, read_table

END = dt.date(9999, 12, 31)
VERSION = "provider_key bigint, npi bigint, provider_name string, specialty string, state string, effective_date date, expiry_date date, is_current boolean"


def _counted(df):
    return collections.Counter(map(tuple, df.collect()))


def _random_versions(rng, n):
    day = lambda: dt.date(2018, 1, 1) + dt.timedelta(days=rng.choice([0, 120, 121, 122, rng.randrange(3000)]))
    return [(k, rng.choice([1, 1, 1, 2, 3]), "n", rng.choice("ab"), rng.choice(["NY", None]), day(), rng.choice([END, day()]), rng.random() < 0.5)
            for k in range(n)]


def test_claims_find_the_version_valid_in_their_year(spark):
    rng = random.Random(1)
    versions = _random_versions(rng, 60)
    claims = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["D", None]), "G", i, 0, 0.0, 0, None, rng.randrange(2015, 2028)) for i in range(400)]
    schema = ("npi bigint, drug_name string, generic_name string, claim_count bigint, beneficiary_count bigint, total_30_day_fills double, "
              "total_day_supply bigint, total_drug_cost decimal(18,2), reporting_year int")
    got = model.fact_as_of(spark.createDataFrame(claims, schema), spark.createDataFrame(versions, VERSION)).collect()
    expected = {}
    for npi, drug, _, i, *_, year in claims:
        day = dt.date(year + 2, 5, 1)
        valid = [(v[5], v[0], v[4], v[3]) for v in versions if v[1] == npi and v[5] <= day <= v[6]]
        if drug:
            expected[i] = max(valid)[1:] if valid else (None, None, None)
    assert {r.claim_count: (r.provider_key, r.state, r.specialty) for r in got} == expected and len(got) == len(expected)


def test_as_of_fact_keeps_every_claim(spark, small_dir):
    claims = staging.stage_claims(landed_records(spark, small_dir)).filter("drug_name is not null and generic_name is not null")
    sums = [F.count(F.lit(1)), F.sum("total_drug_cost"), F.sum("claim_count")]
    assert model_queries.fact_as_of(spark, small_dir).agg(*sums).first() == claims.agg(*sums).first()


def test_repaired_history_has_one_version_a_day(spark, small_dir):
    versions = _random_versions(random.Random(2), 80)
    dim = spark.createDataFrame(versions, VERSION)
    repair = lambda dim: scd.close_overlaps(scd.split_redundant(dim, "provider_key", "npi")[0], "npi")
    once = repair(dim)
    assert {r.issue for r in scd.integrity_issues(once, "npi").collect()} <= {"no_current"}
    assert _counted(repair(once)) == _counted(once)
    kept = {r.provider_key: r for r in once.collect()}
    removed = {r.provider_key for r in scd.split_redundant(dim, "provider_key", "npi")[1].collect()}
    assert kept.keys() | removed == set(range(80)) and not kept.keys() & removed
    for key, npi, *_, start, end, _ in versions:
        rivals = [(-(v[6] - v[5]).days, v[0]) for v in versions if v[1] == npi and v[5] == start and v[6] >= start]
        assert (key in kept) == (end >= start and min(rivals)[1] == key)
        if key in kept:
            starts = [v.effective_date for v in kept.values() if v.npi == npi and v.effective_date > start]
            assert kept[key].expiry_date == min([end, *(s - dt.timedelta(days=1) for s in starts)])
            assert kept[key].is_current == (kept[key].expiry_date == END)
    assert {r.issue for r in scd.integrity_issues(history.scd2_repair(spark, small_dir), "npi").collect()} <= {"no_current"}


def test_running_report_equals_the_full_one(spark, small_dir, tmp_path):
    warehouse, raw = str(tmp_path), landed_records(spark, small_dir)

    def full(rows):
        totals = staging.stage_claims(rows).groupBy("drug_name", "reporting_year").agg(
            F.count(F.lit(1)), F.sum("claim_count"), F.sum("total_drug_cost")).collect()
        out, last = set(), {}
        for row in sorted(totals, key=lambda r: r.reporting_year):
            out.add((*row, last.get(row.drug_name)))
            last[row.drug_name] = row[3]
        return out

    late = F.contains(F.col("src_file"), F.lit("_late"))
    early = raw.filter(F.crc32("src_file") % 2 == 0)
    assert running_report.add_loads(spark, early, warehouse) > 0
    assert set(map(tuple, running_report.report(spark, warehouse).collect())) == full(early)
    assert running_report.add_loads(spark, raw, warehouse) > 0 and running_report.add_loads(spark, raw, warehouse) == 0
    everything = set(map(tuple, running_report.report(spark, warehouse).collect()))
    assert everything == full(raw)
    running_report.withdraw(spark, warehouse, late)
    assert set(map(tuple, running_report.report(spark, warehouse).collect())) == full(raw.filter(~late))
    running_report.add_loads(spark, raw, warehouse)
    assert set(map(tuple, running_report.report(spark, warehouse).collect())) == everything
    assert set(map(tuple, reports.reports_by_load(spark, small_dir).collect())) == full(raw.filter(~late))


def test_changes_turn_the_earlier_table_into_the_later(spark, small_dir):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "z"), (3, "z")], "k int, v string")
    assert _counted(row_changes(a, b)) == {(1, None, -1): 1, (3, "y", -1): 1, (3, "z", 2): 1}
    assert _counted(apply_changes(a, row_changes(a, b))) == _counted(b)
    assert row_changes(a, a).count() == 0
    raw = landed_records(spark, small_dir)
    fact = lambda rows: model.named_fact(staging.stage_claims(rows), staging.stage_providers_latest(rows))
    before = fact(raw.filter(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp")))
    changes = builds.change_feed(spark, small_dir)
    assert changes.count() > 0 and _counted(apply_changes(before, changes)) == _counted(fact(raw))


def test_drift_is_near_the_exact_distance(spark, small_dir, tmp_path):
    claims = staging.stage_claims(landed_records(spark, small_dir)).toPandas()
    names = [name for name, _, _ in staging.MEASURES]
    for _ in range(2):  # the second time from stored sketches
        found = {(r.measure, r.reporting_year): r for r in quality.load_drift(spark, small_dir, warehouse=str(tmp_path)).collect()}
        assert len(found) == len(names) * (claims.reporting_year.nunique() - 1)
        for (name, year), row in found.items():
            own, earlier = (np.sort(claims[name][mask].astype(float)) for mask in (claims.reporting_year == year, claims.reporting_year < year))
            at = np.concatenate([own, earlier])
            exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(earlier, at, "right") / len(earlier)).max()
            assert row.drift == pytest.approx(exact, abs=0.005) and (row.value_count, row.earlier_count) == (len(own), len(earlier))
            assert row.status == ("WARN" if row.drift > 0.1 else "PASS")


def test_a_changed_unit_is_noticed(spark):
    rows = spark.range(60_000).selectExpr("int(id % 3) year", "double(hash(id) % 1000 + 1000) * if(id % 3 = 2, 100, 1) cost")
    status = {r.year: r.status for r in drift.drift(drift.summarise(rows, ["cost"], "year"), "year", 0.1).collect()}
    assert status == {1: "PASS", 2: "WARN"}


def test_columns_are_placed_by_the_header(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_csv")
    usual = landing.parse_records(lines)
    refused = {r.src_file for r in landing.read_headers(lines).filter("refused").collect()}
    assert _counted(ingest.ingest_by_header(spark, small_dir)) == _counted(usual.filter(~F.col("src_file").isin(list(refused))))
    # Files made up for the test.
    header = ",".join(LANDING_COLUMNS)
    turned = ",".join(f'" {name.upper()} "' for name in reversed(LANDING_COLUMNS))
    values = [f"v{i}" for i in range(22)]
    files = {
        "turned": ["﻿" + turned + "\r", ",".join(reversed(values)) + "\r", "too,few", '"open' + "," * 21, ""],
        "short": ["Tot_Clms,Prscrbr_NPI", '"1,""2""",NULL', "1,2,3"],
        "unknown": [header.replace(",Tot_Clms", ",Claims"), ",".join(values)],
        "repeated": [header.replace(",Tot_Clms", ",Tot_Benes"), ",".join(values)],
        "blank": [header + ",", ",".join(values)],
        "open": ['"' + header, ",".join(values)],
    }
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)] + [("headless", 2, ",".join(values))]
    made = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    found = {r.src_file: r.asDict() for r in ingest.ingest_by_header(spark, small_dir, made).collect()}
    assert found["turned"] == {"src_file": "turned", "line_no": 2, **dict(zip(LANDING_COLUMNS, values))}
    assert {k: v for k, v in found["short"].items() if v is not None} == {"src_file": "short", "line_no": 2, "Tot_Clms": '1,"2"'}
    faults = {r.src_file: r.at_fault for r in landing.read_headers(made).filter("refused").collect()}
    assert found.keys() == {"turned", "short"} and faults.keys() == {"unknown", "repeated", "blank", "open", "headless"}
    assert faults["unknown"] == ["claims"] and faults["repeated"] == ["tot_benes"] and faults["blank"] == [""]
