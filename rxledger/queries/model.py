"""Dimension and fact jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.operators.layout import Run
from rxledger.plans import model
from rxledger.plans.warehouse import PrescriberModel
from rxledger.queries.sqltext import with_ctes
from rxledger.queries.staging import STAGE_CLAIMS_SQL, STAGE_PROVIDERS_SQL

DIM_PROVIDER_SQL = """
SELECT npi, concat_ws(', ', last_name, first_name) AS provider_name, specialty, state
FROM stage_providers
"""

DIM_DRUG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY drug_name ASC NULLS LAST, generic_name ASC NULLS LAST) AS BIGINT) AS drug_key,
       drug_name, generic_name,
       CASE WHEN drug_name = generic_name THEN 'Y' ELSE 'N' END AS is_generic
FROM (SELECT DISTINCT drug_name, generic_name FROM stage_claims)
"""

# Staging and dimensions as DuckDB common table expressions, in dependency order.
MODEL_CTES = {
    "stage_providers": STAGE_PROVIDERS_SQL,
    "stage_claims": STAGE_CLAIMS_SQL,
    "dim_provider": DIM_PROVIDER_SQL,
    "dim_drug": DIM_DRUG_SQL,
}

DIM_PROVIDER_QUERY_SQL = with_ctes({"stage_providers": STAGE_PROVIDERS_SQL}, "SELECT * FROM (" + DIM_PROVIDER_SQL + ")")
DIM_DRUG_QUERY_SQL = with_ctes({"stage_claims": STAGE_CLAIMS_SQL}, "SELECT * FROM (" + DIM_DRUG_SQL + ")")

DIM_DRUG_INCREMENTAL_SQL = with_ctes(
    {
        "stage_claims": STAGE_CLAIMS_SQL,
        "prior": """
SELECT CAST(row_number() OVER (ORDER BY drug_name ASC NULLS LAST, generic_name ASC NULLS LAST) AS BIGINT) AS drug_key,
       drug_name, generic_name
FROM (SELECT DISTINCT drug_name, generic_name FROM stage_claims WHERE reporting_year < 2023)""",
        "fresh": """
SELECT DISTINCT drug_name, generic_name FROM stage_claims s WHERE reporting_year = 2023
  AND NOT EXISTS (SELECT 1 FROM prior p WHERE p.drug_name IS NOT DISTINCT FROM s.drug_name
                  AND p.generic_name IS NOT DISTINCT FROM s.generic_name)""",
    },
    """
SELECT drug_key, drug_name, generic_name, CASE WHEN drug_name = generic_name THEN 'Y' ELSE 'N' END AS is_generic FROM prior
UNION ALL
SELECT CAST((SELECT coalesce(max(drug_key), 0) FROM prior)
            + row_number() OVER (ORDER BY drug_name ASC NULLS LAST, generic_name ASC NULLS LAST) AS BIGINT),
       drug_name, generic_name, CASE WHEN drug_name = generic_name THEN 'Y' ELSE 'N' END FROM fresh
""",
)


def dim_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the Type 1 provider dimension and return it."""
    run = Run(spark, new_run_dir(spark, "dim_provider"), "dim_provider")
    out = run.write("dim_provider", PrescriberModel(spark, tables_dir).dim_provider)
    run.publish()
    return out


def dim_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the drug dimension (keys 1..n in name order) and return it."""
    run = Run(spark, new_run_dir(spark, "dim_drug"), "dim_drug")
    out = run.write("dim_drug", PrescriberModel(spark, tables_dir).dim_drug)
    run.publish()
    return out


def dim_drug_incremental(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Extend the drug dimension of the years before ``year`` with the pairs of
    ``year``; earlier keys are kept. Writes the extended dimension."""
    claims = PrescriberModel(spark, tables_dir).stage_claims
    prior = model.dim_drug(claims.filter(F.col("reporting_year") < year))
    extended = model.extend_dim_drug(prior, claims.filter(F.col("reporting_year") == year))
    run = Run(spark, new_run_dir(spark, "dim_drug_incremental"), "dim_drug_incremental")
    out = run.write("dim_drug", extended)
    run.publish()
    return out


def fact_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the claims fact (with its drug dimension) and return the fact."""
    m = PrescriberModel(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "fact_claims"), "fact_claims")
    drugs = run.write("dim_drug", m.dim_drug)
    out = run.write("fct_claims", model.build_fact(m.stage_claims, drugs, m.dim_provider))
    run.publish()
    return out


def fact_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined only to current versions of the Type 2 provider dimension."""
    m = PrescriberModel(spark, tables_dir)
    return m.fact_against(m.provider_history.filter(F.col("is_current")))


def fact_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined to every provider version, current or expired."""
    m = PrescriberModel(spark, tables_dir)
    return m.fact_against(m.provider_history)


def fact_claims_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact built against one staged provider row per id."""
    m = PrescriberModel(spark, tables_dir)
    return m.fact_against(m.stage_providers_latest)


def fact_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim once, with the provider version that was valid when its year was loaded."""
    m = PrescriberModel(spark, tables_dir)
    return model.fact_as_of(m.stage_claims, m.provider_history)
