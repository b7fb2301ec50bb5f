"""Every report and check over eleven made-up records, with the results written out.

The records hold a provider in two cities (whose claims the fact repeats), a
rank tie, a suppressed record, missing and blank drug names and ids, and a
negative cost.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.operators.layout import Run, published_tables
from rxledger.plans import jobs
from rxledger.queries import builds, history, layout, model, quality, reports, staging
from rxledger.sources.catalog import LANDING_COLUMNS

FIELDS = ("Prscrbr_NPI", "Prscrbr_Last_Org_Name", "Prscrbr_First_Name", "Prscrbr_City", "Prscrbr_State_Abrvtn",
          "Prscrbr_Type", "Brnd_Name", "Gnrc_Name", "Tot_Clms", "Tot_Drug_Cst")
RECORDS = [
    ("9000000001", " Ames ", "Ada", "albany", "ny", "Internal Medicine", "Brandex", "Alphamol", "120", "1000.50"),
    ("9000000001", "Ames", "Ada", "ALBANY", "NY", "Internal Medicine", "alphamol", "Alphamol", "80", "199.50"),
    ("9000000002", "Boyd", "Bo", "Buffalo", "NY", "Internal Medicine", "Brandex", "Alphamol", "11", "1200.00"),
    ("9000000003", "Cole Clinic", None, "Austin", "TX", "Cardiology", "Betacin", "Betacin", "30", "-5.25"),
    ("9000000004", "Dunn", "Di", "Dallas", "TX", "Cardiology", "Gammex", None, "15", "75.00"),
    ("9000000005", "Eng", "Ed", "Reno", "NV", "Dentist", None, "Alphamol", "20", "10.00"),
    (None, "Fox", "Fay", "Reno", "NV", "Dentist", "Brandex", "Alphamol", "12", "10.00"),
    ("9000000006", "Gray", "Gil", "Troy", "NY", "Dentist", "Betacin", "Betacin", "*", "*"),
    ("9000000005", "Eng", "Ed", "Reno", "NV", "Dentist", "  ", "Alphamol", "13", "10.00"),
    ("9000000007", "Hale", "Hu", "Utica", "NY", "Cardiology", "Brandex", "Alphamol", "10", "50.00"),
    ("9000000007", "Hale", "Hu", "Ithaca", "NY", "Cardiology", "Betacin", "Betacin", "20", "25.00"),
]


def write_landing(spark, folder, records=RECORDS, fills=None):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LANDING_COLUMNS] + [
        T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType()),
        T.StructField("data_year", T.IntegerType()), T.StructField("loaded_at", T.TimestampType())])
    rows = []
    for line, record in enumerate(records, 2):
        values = {**dict(zip(FIELDS, record)), "Tot_30day_Fills": fills[line - 2] if fills else None}
        rows.append((*[values.get(c) for c in LANDING_COLUMNS], "claims_2023.csv", line, 2023, dt.datetime(2025, 5, 1)))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/partd_raw.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_landing(spark, tmp_path_factory.mktemp("landing"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_repeats_claims_per_provider_row(spark, tables):
    fact = model.fact_claims(spark, tables)
    assert fact.count() == 9
    found = [(r["npi"], r["claim_count"], r["total_drug_cost"]) for r in fact.collect() if r["npi"] == 9000000007]
    assert sorted(found) == [(9000000007, 10, D("50.00"))] * 2 + [(9000000007, 20, D("25.00"))] * 2
    assert model.fact_claims_dedup(spark, tables).count() == 7


def test_top_prescribers(spark, tables):
    ny = [("Ames, Ada", "Internal Medicine", D("1200.00"), 1), ("Boyd, Bo", "Internal Medicine", D("1200.00"), 1),
          ("Hale, Hu", "Cardiology", D("300.00"), 2), ("Gray, Gil", "Dentist", D("0.00"), 3)]
    expected = sorted([("NY", *r) for r in ny] + [("TX", "Cole Clinic", "Cardiology", D("-5.25"), 1)], key=repr)
    assert rows(reports.top_prescribers(spark, tables)) == expected
    by_year = reports.top_prescribers_by_year(spark, tables)
    assert rows(by_year) == sorted([(2023, *r) for r in expected], key=repr)
    page = [tuple(r) for r in reports.top_prescribers_page(spark, tables).collect()]
    assert page == [("NY", *r) for r in ny] + [("TX", "Cole Clinic", "Cardiology", D("-5.25"), 1)]
    masked = sorted(r[0::3] for r in rows(reports.masked_top_prescribers(spark, tables)))
    assert masked == [("NY", D("0.00")), ("NY", D("300.00")), ("NY", D("2400.00")), ("TX", D("-5.25"))]
    assert reports.rank_overflow(spark, tables, n=3).collect() == [("NY", 4)]


def test_star_detail_pairs_every_claim_with_every_provider_row(spark, tables):
    found = rows(reports.star_detail(spark, tables))
    assert len(found) == 13  # two claims of a provider with two rows count four times each
    assert found.count(("Hale, Hu", "Cardiology", "NY", "BRANDEX", "N", 10, D("50.00"))) == 4


def test_brand_share(spark, tables):
    ratios = [("Cardiology", 20, 70, 0.2222), ("Dentist", 0, 0, None), ("Internal Medicine", 131, 80, 0.6209)]
    assert rows(reports.brand_ratio(spark, tables)) == ratios
    assert rows(reports.brand_ratio_leaders(spark, tables)) == ratios[2:]


def test_yearly_volume(spark, tables):
    names = (("ALPHAMOL", 80), ("BETACIN", 70), ("BRANDEX", 151))
    assert rows(reports.yoy_volume(spark, tables)) == [(name, 2023, n, None, None) for name, n in names]
    after = [r for r in rows(reports.yoy_backfill(spark, tables)) if r[1] == 2023]
    assert after == [("ALPHAMOL", 2023, 80, 40, 100.0), ("BETACIN", 2023, 70, 35, 100.0), ("BRANDEX", 2023, 151, 76, 98.68)]


def test_slice_reads_a_published_layout_or_nothing(spark, tables, tmp_path):
    expected = [("NY", "Internal Medicine", D("2400.00"), 211)]
    assert rows(layout.clustered_slice(spark, tables)) == expected
    assert rows(layout.clustered_slice(spark, tables, specialty="internal medicine")) == []
    jobs.full_build(spark, spark.read.parquet(f"{tables}/partd_raw.parquet"), str(tmp_path), fact_files=4)
    assert rows(layout.clustered_slice(spark, tables, warehouse=str(tmp_path))) == expected


def test_spend_by_drug_and_share(spark, tables):
    shares = {r[1]: r[5] for r in rows(reports.provider_spend_share(spark, tables)) if r[0] == "NY"}
    assert shares == {"Ames, Ada": 0.4444, "Boyd, Bo": 0.4444, "Hale, Hu": 0.1111, "Gray, Gil": 0.0}
    assert ("NY", "BRANDEX", D("2300.50"), 151) in rows(reports.drug_spend_by_state(spark, tables))


def test_cost_per_claim_by_specialty(spark, tables):
    assert rows(reports.specialty_cost_per_claim(spark, tables)) == [
        ("Cardiology", 2023, D("144.75"), 90, D("1.61")), ("Dentist", 2023, D("0.00"), 0, None),
        ("Internal Medicine", 2023, D("2400.00"), 211, D("11.37"))]


def test_prescribers_against_their_peers(spark, tables):
    found = {r["npi"]: r for r in reports.prescriber_peers(spark, tables).collect()}
    assert set(found) == {9000000001, 9000000002, 9000000003, 9000000007}
    one, other = found[9000000001], found[9000000002]
    assert (one["total_cost"], one["total_claims"], one["cost_per_claim"], one["peer_count"]) == (D("1200.00"), 200, 6.0, 2)
    assert one["peer_median"] == other["peer_median"] == pytest.approx((6 + 1200 / 11) / 2)
    assert one["ratio_to_median"] == pytest.approx(6 / one["peer_median"])


def test_brand_cost_at_the_price_of_the_generic(spark, tmp_path):
    records = [("1", *RECORDS[0][1:6], brand, "Alphamol", "10", cost) for brand, cost in
               (("Brandex", "90"), ("Brandex", "30"), ("alphamol", "20"), ("Alphamol ", "10"), ("Brandex", "-5"))]
    folder = write_landing(spark, tmp_path, records, fills=["3", "1", "4", "1", "2"])
    assert rows(reports.generic_substitution(spark, folder)) == [("BRANDEX", "ALPHAMOL", 2023, D("120.00"), 4.0, 6.0, 24.0)]


def test_figures_restated_by_late_files(spark, tables, tmp_path):
    """Record 1 was on time and came again late; record 3 came late only."""
    late = F.lit(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    raw = spark.read.parquet(f"{tables}/partd_raw.parquet").withColumn("loaded_at", F.lit(dt.datetime(2025, 4, 1)))
    again = raw.filter("src_line IN (2, 4)").withColumn("loaded_at", late)
    raw.filter("src_line <> 4").unionByName(again).write.parquet(f"{tmp_path}/partd_raw.parquet")
    assert rows(reports.late_file_restatement(spark, str(tmp_path))) == [
        ("BRANDEX", 2023, 130, 141, D("1050.50"), D("2250.50"), 1)]


def test_standard_checks(spark, tables):
    results = [job(spark, tables).first()[2:6] for job in (quality.dq_null_rate, quality.dq_negative_cost, quality.dq_reconciliation)]
    assert results == [(8, 0, D("0.00"), "PASS"), (9, 1, D("11.11"), "FAIL"), (11, 2, D("18.18"), "PASS")]


def test_partitioned_landing_table_gives_the_same_tables(spark, tables, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/partd_raw.parquet")
    source.write.partitionBy("data_year").parquet(f"{tmp_path}/partd_raw.parquet")
    for name in ("dq_results", "provider_history"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(builds.full_build(spark, str(tmp_path))) == rows(model.fact_claims(spark, str(tmp_path)))
    assert rows(builds.refresh_run(spark, str(tmp_path))) == rows(history.scd2_apply(spark, str(tmp_path)))


@pytest.mark.parametrize("claims,expected", [("12\n", 0), ("12\r", 0), ("0.49999999999999999999999", 0), ("0.5", 1), ("1e1", 10)])
def test_measures_are_parsed_strictly_and_rounded_once(spark, tmp_path, claims, expected):
    folder = write_landing(spark, tmp_path, [(*RECORDS[0][:8], claims, "1")])
    assert staging.stage_claims(spark, folder).first()["claim_count"] == expected


@pytest.mark.parametrize("npi", ["7\n", "7\r", "7x"])
def test_bad_ids_fail_the_job(spark, tmp_path, npi):
    folder = write_landing(spark, tmp_path, [(npi, *RECORDS[0][1:])])
    for job in (staging.stage_claims, staging.stage_providers, model.dim_drug, quality.dq_reconciliation):
        with pytest.raises(Exception, match="not an integer"):
            job(spark, folder).collect()


def test_a_stale_run_cannot_hide_a_newer_one(spark, tmp_path):
    first, second = (Run(spark, str(tmp_path), "job") for _ in range(2))
    second.write("t", spark.range(2))
    second.publish()
    first.write("t", spark.range(1))
    with pytest.raises(RuntimeError, match="another run"):
        first.publish()
    assert published_tables(spark, str(tmp_path)) == second.tables


def test_a_hot_provider_is_summed_before_the_shuffle(spark, tmp_path):
    """With 70% of claims on one id, no task of the report reads more than a few summed rows."""
    records = [(str(9000000000 + (0 if i % 10 < 7 else i)), *RECORDS[0][1:]) for i in range(3000)]
    folder = write_landing(spark, tmp_path, records)
    df = reports.top_prescribers(spark, folder)
    df.collect()
    assert "partial_sum" in df._jdf.queryExecution().executedPlan().toString()
