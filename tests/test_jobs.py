"""Jobs without a DuckDB statement beside them, checked against brute force and their laws."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from rxledger.queries import builds, history, quality, staging
from rxledger.sources.catalog import read_table

from compare import duck


def _staged_by_year(con):
    rows = con.execute(
        """SELECT DISTINCT CAST(trim(Prscrbr_NPI, ' ') AS BIGINT), nullif(trim(Prscrbr_Last_Org_Name, ' '), ''),
                  nullif(trim(Prscrbr_First_Name, ' '), ''), upper(nullif(trim(Prscrbr_State_Abrvtn, ' '), '')),
                  nullif(trim(Prscrbr_Type, ' '), ''), upper(nullif(trim(Prscrbr_City, ' '), '')), data_year
           FROM partd_raw WHERE Prscrbr_NPI IS NOT NULL"""
    ).fetchall()
    by_year = collections.defaultdict(list)
    for npi, last, first, state, spec, _city, year in rows:
        name = ", ".join(p for p in (last, first) if p is not None)
        by_year[year].append((npi, name, spec, state))
    return by_year


def _replay(by_year, first, last):
    """Type 2 rules applied row by row in plain Python."""
    dim = [dict(npi=n, name=nm, spec=sp, state=st, eff=dt.date(first + 2, 5, 1), exp=dt.date(9999, 12, 31), cur=True)
           for n, nm, sp, st in by_year[first]]
    for year in range(first + 1, last + 1):
        day = dt.date(year + 2, 5, 1)
        source = by_year[year]
        for row in dim:
            if row["cur"] and any(n == row["npi"] and (
                    (sp is not None and row["spec"] is not None and sp != row["spec"])
                    or (st is not None and row["state"] is not None and st != row["state"])) for n, _, sp, st in source):
                row["cur"], row["exp"] = False, day - dt.timedelta(days=1)
        current = {r["npi"] for r in dim if r["cur"]}
        dim += [dict(npi=n, name=nm, spec=sp, state=st, eff=day, exp=dt.date(9999, 12, 31), cur=True)
                for n, nm, sp, st in source if n not in current]
    return sorted((r["npi"], r["name"], r["spec"], r["state"], r["eff"], r["exp"], r["cur"]) for r in dim)


def test_replay_years_matches_a_row_by_row_model(spark, small_dir):
    want = _replay(_staged_by_year(duck(small_dir)), 2017, 2023)
    got = history.scd2_replay_years(spark, small_dir).collect()
    keys = [r.provider_key for r in got]
    assert len(keys) == len(set(keys))
    rows = sorted((r.npi, r.provider_name, r.specialty, r.state, r.effective_date, r.expiry_date, r.is_current)
                  for r in got)
    assert rows == want


def test_refresh_publishes_what_apply_computes(spark, small_dir):
    refreshed = sorted(map(tuple, builds.refresh_run(spark, small_dir).collect()))
    applied = sorted(map(tuple, history.scd2_apply(spark, small_dir).collect()))
    assert refreshed == applied


def test_quality_log_appends_three_rows_at_the_time_of_the_run(spark, small_dir):
    appended = quality.dq_log(spark, small_dir).collect()
    assert sorted(r.check_name for r in appended) == [
        "negative_drug_cost", "null_npi_rate", "raw_to_staging_row_reconciliation"]
    assert len({r.checked_at for r in appended}) == 1


def test_preview_is_a_sub_multiset_of_the_projection(spark, small_dir):
    preview = staging.raw_preview(spark, small_dir)
    cols = preview.columns
    rows = collections.Counter(map(tuple, preview.collect()))
    table = collections.Counter(map(tuple, read_table(spark, small_dir, "partd_raw").select(*cols).collect()))
    assert sum(rows.values()) == 10 and all(table[r] >= n for r, n in rows.items())


def test_approximate_counts_stay_within_tolerance(spark, small_dir):
    con = duck(small_dir)
    exact = con.execute("SELECT count(DISTINCT Prscrbr_NPI) FROM partd_raw").fetchone()[0]
    approx = staging.key_profile_approx(spark, small_dir).first().unique_providers_loaded
    assert abs(approx - exact) <= max(2, 0.05 * exact)
    exact_states = dict(con.execute(staging.PROVIDERS_PER_STATE_EXACT_SQL).fetchall())
    got = dict(map(tuple, staging.providers_per_state_approx(spark, small_dir).collect()))
    assert set(got) == set(exact_states)
    assert all(abs(got[s] - n) <= max(2, 0.05 * n) for s, n in exact_states.items())


def test_build_registers_report_views_for_sql(spark, small_dir):
    import tempfile

    from rxledger.plans import jobs
    from rxledger.queries import reports
    from rxledger.sources.catalog import landed_records

    warehouse = tempfile.mkdtemp(prefix="rxledger-test-")
    jobs.full_build(spark, landed_records(spark, small_dir), warehouse,
                    quality_log=read_table(spark, small_dir, "dq_results"))
    top = spark.sql("SELECT * FROM v_top_10_prescribers_by_state")
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, reports.top_prescribers(spark, small_dir).collect()))
    card = spark.sql("SELECT check_name, status FROM v_dq_pipeline_scorecard").collect()
    assert {"null_npi_rate", "negative_drug_cost", "raw_to_staging_row_reconciliation"} <= {r.check_name for r in card}
    assert spark.sql("SELECT count(*) FROM v_yoy_drug_volume").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM v_specialty_brand_ratios").first()[0] > 0


def test_reports_do_not_depend_on_partition_count(spark, small_dir):
    from rxledger.queries import reports

    results = []
    for parts in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append((sorted(map(tuple, reports.top_prescribers(spark, small_dir).collect())),
                            sorted(map(tuple, model_dim_drug(spark, small_dir)))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def model_dim_drug(spark, tables_dir):
    from rxledger.plans.warehouse import PrescriberModel

    return PrescriberModel(spark, tables_dir).dim_drug.collect()


def test_refresh_rerun_changes_nothing_when_sources_agree(spark, small_dir):
    import tempfile

    from rxledger.operators.layout import published_tables
    from rxledger.plans import jobs
    from rxledger.sources.catalog import landed_records

    warehouse = tempfile.mkdtemp(prefix="rxledger-test-")
    raw = landed_records(spark, small_dir)
    dim = read_table(spark, small_dir, "provider_history")
    first = sorted(map(tuple, jobs.refresh(spark, raw, warehouse, 2023, dt.date(2025, 5, 1),
                                           dimension=dim)["dim_provider"].collect()))
    second = sorted(map(tuple, jobs.refresh(spark, raw, warehouse, 2023, dt.date(2025, 5, 1))["dim_provider"].collect()))
    assert first == second
    assert spark.read.parquet(published_tables(spark, warehouse)["dq_results"]).count() == 2
