"""Report jobs: ranked spend, brand share, year-over-year volume."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.functions.masking import apply_masks, PRIVILEGED_ROLES
from rxledger.functions.text import generic_flag
from rxledger.operators.ranking import first_per_key
from rxledger.plans import reports, running_report
from rxledger.plans.staging import stage_claims
from rxledger.plans.warehouse import PrescriberModel
from rxledger.sources.catalog import landed_records

# Name of the view under which the top-prescriber report is registered.
TOP_PRESCRIBERS_VIEW = "v_top_10_prescribers_by_state"


def reports_by_load(spark: SparkSession, tables_dir: str, withdrawn: str = "_late", warehouse: str | None = None) -> DataFrame:
    """Yearly drug totals after adding every load, then taking out the files with ``withdrawn`` in their names.

    A ``warehouse`` keeps the sums of earlier calls, whose records are not read again.
    """
    warehouse = warehouse or new_run_dir(spark, "reports_by_load")
    running_report.add_loads(spark, landed_records(spark, tables_dir), warehouse)
    running_report.withdraw(spark, warehouse, F.contains(F.col("src_file"), F.lit(withdrawn)))
    return running_report.report(spark, warehouse)


def top_prescribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten prescribers by drug spend per state, ties kept."""
    m = PrescriberModel(spark, tables_dir)
    return reports.top_prescribers(reports.staged_spend(m.stage_claims, m.dim_provider), m.dim_provider)


def top_prescribers_page(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Register the top-prescriber view and read its first page of ``n`` rows."""
    top_prescribers(spark, tables_dir).createOrReplaceTempView(TOP_PRESCRIBERS_VIEW)
    view = spark.table(TOP_PRESCRIBERS_VIEW)
    return view.orderBy(
        F.col("state").asc_nulls_last(),
        F.col("spend_rank").asc(),
        F.col("provider_name").asc_nulls_last(),
        F.col("specialty").asc_nulls_last(),
    ).limit(n)


def rank_overflow(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """States whose top-ten list holds more than ``n`` rows because of ties."""
    return reports.rank_overflow(top_prescribers(spark, tables_dir), n)


def top_prescribers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten prescribers by spend per state, separately for each reporting year."""
    m = PrescriberModel(spark, tables_dir)
    spend = reports.staged_spend(m.stage_claims, m.dim_provider, ["reporting_year"])
    return reports.top_prescribers_by_year(spend, m.dim_provider)


def masked_top_prescribers(spark: SparkSession, tables_dir: str, role: str = "analyst_restricted") -> DataFrame:
    """Top prescribers as ``role`` sees them: names masked before grouping."""
    m = PrescriberModel(spark, tables_dir)
    providers = apply_masks(m.dim_provider, {"provider_name": PRIVILEGED_ROLES}, role)
    return reports.top_prescribers(reports.staged_spend(m.stage_claims, m.dim_provider), providers)


def top_prescribers_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top prescribers counting claims only against current provider versions."""
    m = PrescriberModel(spark, tables_dir)
    current = m.provider_history.filter(F.col("is_current"))
    return reports.top_prescribers(reports.staged_spend(m.stage_claims, current), current)


def _brand_share(spark: SparkSession, tables_dir: str, claim_keys: list[str], provider_keys: list[str]) -> DataFrame:
    m = PrescriberModel(spark, tables_dir)
    flagged = m.stage_claims.withColumn("is_generic", generic_flag("drug_name", "generic_name"))
    totals = reports.staged_totals(flagged, m.dim_provider, ["is_generic", *claim_keys], provider_keys)
    return reports.brand_share(totals, [*provider_keys, *claim_keys])


def brand_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and generic claims and brand share per specialty."""
    return _brand_share(spark, tables_dir, [], ["specialty"])


def brand_ratio_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen specialties with the highest brand share and enough volume."""
    return reports.brand_ratio_leaders(brand_ratio(spark, tables_dir))


def brand_ratio_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and generic claims and brand share per state and reporting year."""
    return _brand_share(spark, tables_dir, ["reporting_year"], ["state"])


def _yearly_change(claims: DataFrame, providers: DataFrame) -> DataFrame:
    totals = reports.staged_totals(claims, providers, ["drug_name", "reporting_year"])
    return reports.yearly_change(totals.select("drug_name", "reporting_year", F.col("claims").alias("total_claims")))


def yoy_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per drug name and year with the change against the prior year present."""
    m = PrescriberModel(spark, tables_dir)
    return _yearly_change(m.stage_claims, m.dim_provider)


def yoy_page(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First page of the year-over-year report by drug name and year."""
    return yoy_volume(spark, tables_dir).orderBy(
        F.col("drug_name").asc_nulls_last(), F.col("reporting_year").asc()
    ).limit(n)


def yoy_backfill(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Year-over-year volume of ``year`` against a simulated prior year at half volume."""
    m = PrescriberModel(spark, tables_dir)
    return _yearly_change(reports.with_scaled_prior_year(m.stage_claims, year), m.dim_provider)


def star_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with provider and drug attributes attached."""
    m = PrescriberModel(spark, tables_dir)
    return reports.star_detail(m.stage_claims, m.dim_provider, m.dim_drug)


def drug_spend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost and claims per state and drug name."""
    m = PrescriberModel(spark, tables_dir)
    totals = reports.staged_totals(m.stage_claims, m.dim_provider, ["drug_name"], ["state"])
    return totals.select("state", "drug_name", F.col("cost").alias("total_cost"), F.col("claims").alias("total_claims"))


def provider_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider group's share of its state's drug spend."""
    m = PrescriberModel(spark, tables_dir)
    return reports.provider_spend_share(reports.staged_spend(m.stage_claims, m.dim_provider), m.dim_provider)


def specialty_cost_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug cost per claim for each specialty and reporting year."""
    m = PrescriberModel(spark, tables_dir)
    return reports.specialty_cost_per_claim(m.stage_claims, m.dim_provider)


def prescriber_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prescriber's yearly cost per claim against the median of their specialty."""
    m = PrescriberModel(spark, tables_dir)
    return reports.prescriber_peers(m.stage_claims, m.stage_providers_latest)


def generic_substitution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What brand prescriptions would have cost at the price of their generic."""
    return reports.generic_substitution(PrescriberModel(spark, tables_dir).stage_claims)


def late_file_restatement(spark: SparkSession, tables_dir: str,
                          published: _dt.datetime = _dt.datetime(2025, 5, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Yearly drug figures changed by files that arrived after ``published``, before and after.

    A file line counts at its first load, so loading it again changes nothing.
    """
    first_loads = first_per_key(landed_records(spark, tables_dir), ["src_file", "src_line"], [F.col("loaded_at")])
    return reports.late_restatement(stage_claims(first_loads, "loaded_at", "src_file"), F.lit(published))
