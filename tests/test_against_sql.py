"""Every job with a DuckDB statement beside it returns the same rows."""

import pytest

from rxledger.queries import history, ingest, masking, model, quality, staging

from compare import assert_same, duck

OPEN_TIME = ("checked_at", "loaded_at")

CASES = [
    (staging.stage_providers, staging.STAGE_PROVIDERS_SQL, ()),
    (staging.stage_claims, staging.STAGE_CLAIMS_SQL, ()),
    (staging.stage_providers_latest, staging.STAGE_PROVIDERS_LATEST_SQL, ()),
    (staging.staged_specialty_override, staging.STAGED_SPECIALTY_OVERRIDE_SQL, ()),
    (staging.layer_counts, staging.LAYER_COUNTS_SQL, ()),
    (staging.key_profile, staging.KEY_PROFILE_SQL, ()),
    (staging.raw_reload_dedupe, staging.RAW_RELOAD_DEDUPE_SQL, ()),
    (staging.suppression_profile, staging.SUPPRESSION_PROFILE_SQL, ()),
    (staging.provider_changes_by_year, staging.PROVIDER_CHANGES_BY_YEAR_SQL, ()),
    (staging.provider_variants, staging.PROVIDER_VARIANTS_SQL, ()),
    (model.dim_provider, model.DIM_PROVIDER_QUERY_SQL, ()),
    (model.dim_drug, model.DIM_DRUG_QUERY_SQL, ()),
    (model.dim_drug_incremental, model.DIM_DRUG_INCREMENTAL_SQL, ()),
    (history.scd2_seed, history.SCD2_SEED_SQL, ()),
    (history.scd2_expire, history.SCD2_EXPIRE_SQL, ()),
    (history.scd2_insert, history.SCD2_INSERT_SQL, ()),
    (history.scd2_apply, history.SCD2_APPLY_SQL, ()),
    (history.scd2_apply_null_safe, history.SCD2_APPLY_NULL_SAFE_SQL, ()),
    (history.scd2_history, history.SCD2_HISTORY_SQL, ()),
    (history.provider_as_of, history.PROVIDER_AS_OF_SQL, ()),
    (history.scd2_integrity_check, history.SCD2_INTEGRITY_CHECK_SQL, ()),
    (quality.dq_null_rate, quality.DQ_NULL_RATE_SQL, OPEN_TIME),
    (quality.dq_null_rate_raw, quality.DQ_NULL_RATE_RAW_SQL, OPEN_TIME),
    (quality.dq_reconciliation, quality.DQ_RECONCILIATION_SQL, OPEN_TIME),
    (quality.fact_loss_check, quality.FACT_LOSS_CHECK_SQL, OPEN_TIME),
    (quality.fact_multiplication_check, quality.FACT_MULTIPLICATION_CHECK_SQL, OPEN_TIME),
    (quality.dq_scorecard, quality.DQ_SCORECARD_SQL, ()),
    (masking.mask_privileged, masking.MASK_PRIVILEGED_SQL, ()),
    (masking.mask_restricted, masking.MASK_RESTRICTED_SQL, ()),
    (ingest.ingest_csv, ingest.INGEST_CSV_SQL, ()),
    (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL, ()),
    (ingest.load_audit, ingest.LOAD_AUDIT_SQL, OPEN_TIME),
    (ingest.ingest_incremental, ingest.INGEST_INCREMENTAL_SQL, ()),
    (ingest.landing_header_check, ingest.LANDING_HEADER_CHECK_SQL, ()),
    (ingest.load_history_recent, ingest.LOAD_HISTORY_RECENT_SQL, ()),
    (ingest.load_history_reconcile, ingest.LOAD_HISTORY_RECONCILE_SQL, ()),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("job,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, con, job, sql, skip):
    assert_same(job(spark, small_dir), con, sql, skip)
