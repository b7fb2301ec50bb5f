"""Reports summed before the joins equal the same reports over the built fact."""

import pytest
from pyspark.sql import functions as F

from rxledger.operators import quality as checks
from rxledger.plans import reports as plans
from rxledger.plans.warehouse import PrescriberModel
from rxledger.queries import quality, reports


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return PrescriberModel(spark, small_dir)


def same_rows(got, want):
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_brand_share(spark, small_dir, model):
    same_rows(reports.brand_ratio(spark, small_dir), plans.brand_ratio(model.fact_claims, model.dim_drug))
    same_rows(reports.brand_ratio_by_state_year(spark, small_dir),
              plans.brand_ratio(model.fact_claims, model.dim_drug, ["state", "reporting_year"]))


def test_yearly_volume(spark, small_dir, model):
    same_rows(reports.yoy_volume(spark, small_dir), plans.yoy_volume(model.fact_claims, model.dim_drug))
    same_rows(reports.yoy_backfill(spark, small_dir),
              plans.yoy_volume(plans.with_scaled_prior_year(model.fact_claims, 2023), model.dim_drug))


def test_drug_spend_by_state(spark, small_dir, model):
    named = model.fact_claims.join(model.dim_drug, "drug_key").groupBy("state", "drug_name").agg(
        F.sum("total_drug_cost").cast(plans.SPEND).alias("total_cost"), F.sum("claim_count").alias("total_claims"))
    same_rows(reports.drug_spend_by_state(spark, small_dir), named)


def test_negative_cost_counts_every_fact_row(spark, small_dir, model):
    over_fact = checks.no_violations(model.fact_claims, F.col("total_drug_cost") < 0, "negative_drug_cost", "fact")
    same_rows(quality.dq_negative_cost(spark, small_dir).drop("checked_at"), over_fact.drop("checked_at"))


@pytest.mark.parametrize("report", [reports.brand_ratio, reports.yoy_volume, reports.drug_spend_by_state, quality.dq_negative_cost])
def test_no_drug_dimension_and_one_id_check_in_the_plan(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "drug_key" not in plan
    claims = [line for line in plan.splitlines() if "Brnd_Name" in line and "raise_error" in line]
    assert len(claims) == 1 and claims[0].count("raise_error") == 1
