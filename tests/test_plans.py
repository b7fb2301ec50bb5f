"""Plan shape: no Python in the row path, top-N limited before the shuffle."""

import pytest

from rxledger.queries import history, ingest, model, quality, reports, staging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [staging.stage_claims, staging.stage_providers_latest, staging.suppression_profile, model.fact_claims_dedup,
        reports.top_prescribers, reports.brand_ratio, reports.yoy_volume, reports.star_detail,
        history.scd2_expire, history.scd2_integrity_check, quality.dq_scorecard, quality.fact_loss_check,
        ingest.landing_header_check, ingest.load_history_reconcile]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_is_limited_per_group_before_the_shuffle(spark, small_dir):
    for job in (reports.top_prescribers, reports.top_prescribers_by_year):
        df = job(spark, small_dir)
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().toString()
