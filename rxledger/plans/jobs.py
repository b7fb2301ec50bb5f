"""End-to-end jobs: the initial build and the periodic refresh.

Both write every table of a run into a fresh run folder and publish the run
last (see :mod:`rxledger.operators.layout`), so a failure leaves the previous
published run as it was. Each layer is written once and read back, so the
landed text is parsed once. A DataFrame keeps the files it found when it was
created, so all tables of a run derive from one snapshot of the landing table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import quality
from rxledger.operators.layout import Run, clustered_file_count, published_parts, read_parts, register_views
from rxledger.plans import model, providers, reports, staging

CLUSTER_KEYS = ("state", "specialty")

# Names under which the build registers its report views.
REPORT_VIEWS = {
    "top_prescribers": "v_top_10_prescribers_by_state",
    "brand_ratio": "v_specialty_brand_ratios",
    "yoy_volume": "v_yoy_drug_volume",
    "scorecard": "v_dq_pipeline_scorecard",
}


def full_build(spark: SparkSession, raw: DataFrame, warehouse: str, quality_log: DataFrame | None = None,
               run_date: _dt.date | None = None, fact_files: int | None = None) -> dict[str, DataFrame]:
    """Landed records to staging, dimensions, clustered fact, views and checks.

    ``quality_log`` is the log to continue (earlier rows are kept as they
    are). Returns the written tables by name.
    """
    run_date = run_date or _dt.date.today()
    run = Run(spark, warehouse, "full_build")
    landed = raw
    stg_providers = run.write("stg_prescribers", staging.stage_providers(landed))
    stg_claims = run.write("stg_drug_claims", staging.stage_claims(landed))
    drugs = run.write("dim_drug", model.dim_drug(stg_claims))
    dim = run.write("dim_provider", providers.seed(stg_providers, run_date))
    current = dim.filter(F.col("is_current"))
    files = fact_files or clustered_file_count(landed.count())
    fact = run.write_clustered("fct_claims", model.build_fact(stg_claims, drugs, current), CLUSTER_KEYS,
                               num_files=files)

    log = quality_log.select(*quality.CHECK_COLUMNS) if quality_log is not None else None
    checks = standard_checks(landed, stg_providers, stg_claims, fact)
    full_log = checks if log is None else log.unionByName(checks)
    dq = run.write("dq_results", full_log)
    run.publish()

    register_reports(fact, drugs, current, dq)
    return {
        "stg_prescribers": stg_providers,
        "stg_drug_claims": stg_claims,
        "dim_drug": drugs,
        "dim_provider": dim,
        "fct_claims": fact,
        "dq_results": dq,
    }


def standard_checks(landed: DataFrame, stg_providers: DataFrame, stg_claims: DataFrame, fact: DataFrame) -> DataFrame:
    """The three checks of every build: missing ids, negative costs, and records that did not reach staging."""
    stamp = quality.run_time()
    return (
        quality.null_rate(stg_providers, "npi", "null_npi_rate", "staging", checked_at=stamp)
        .unionByName(quality.no_violations(fact, F.col("total_drug_cost") < 0, "negative_drug_cost", "fact",
                                           checked_at=stamp))
        .unionByName(quality.reconcile(landed, stg_claims, "raw_to_staging_row_reconciliation", "staging",
                                       checked_at=stamp))
    )


def register_reports(fact: DataFrame, drugs: DataFrame, current: DataFrame, quality_log: DataFrame) -> None:
    """Register the report views over the tables of a build."""
    register_views(
        {
            REPORT_VIEWS["top_prescribers"]: reports.top_prescribers(
                fact, current.select("npi", "provider_name", "specialty", "state")),
            REPORT_VIEWS["brand_ratio"]: reports.brand_ratio(fact, drugs),
            REPORT_VIEWS["yoy_volume"]: reports.yoy_volume(fact, drugs),
            REPORT_VIEWS["scorecard"]: quality.scorecard(quality_log),
        }
    )


def refresh(spark: SparkSession, raw: DataFrame, warehouse: str, year: int, as_of: _dt.date,
            dimension: DataFrame | None = None, quality_log: DataFrame | None = None) -> dict[str, DataFrame]:
    """Restage, apply one data year to the Type 2 provider dimension, log the
    row reconciliation, publish all together.

    The previous dimension and log come from the newest published run in
    ``warehouse``; ``dimension`` and ``quality_log`` seed a warehouse with
    no published run. Tables the refresh does not rewrite are carried over.
    """
    previous = published_parts(spark, warehouse)
    if "dim_provider" in previous:
        dimension = read_parts(spark, previous["dim_provider"])
    if "dq_results" in previous:
        quality_log = read_parts(spark, previous["dq_results"])
    if dimension is None:
        raise ValueError("no published provider dimension and none given")

    run = Run(spark, warehouse, "refresh")
    for name in previous.keys() - {"stg_prescribers", "stg_drug_claims", "dim_provider", "dq_results"}:
        run.carry(name, *previous[name])
    stg_providers = run.write("stg_prescribers", staging.stage_providers(raw))
    stg_claims = run.write("stg_drug_claims", staging.stage_claims(raw))
    source = staging.stage_providers_for_year(raw, year)
    dim = run.write("dim_provider", providers.apply(dimension, source, as_of))
    log = quality_log.select(*quality.CHECK_COLUMNS) if quality_log is not None else None
    stamp = quality.run_time()
    check = quality.reconcile(raw, stg_claims, "raw_to_staging_row_reconciliation", "staging", checked_at=stamp)
    dq = run.write("dq_results", check if log is None else log.unionByName(check))
    run.publish()
    return {"stg_prescribers": stg_providers, "stg_drug_claims": stg_claims, "dim_provider": dim, "dq_results": dq}
