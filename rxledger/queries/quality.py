"""Quality-check jobs, the append-only quality log and its scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir, shared_dir
from rxledger.operators import drift, quality
from rxledger.operators.layout import Run, append_rows, published_parts, read_parts
from rxledger.plans.reports import staged_totals
from rxledger.plans.staging import MEASURES
from rxledger.plans.warehouse import PrescriberModel
from rxledger.queries.model import MODEL_CTES
from rxledger.queries.sqltext import round_ratio_sql, with_ctes
from rxledger.sources.catalog import read_table


def _check_sql(name: str, layer: str, source: str, failed: str, status: str) -> str:
    return f"""
SELECT '{name}' AS check_name, '{layer}' AS layer, records_checked, records_failed,
       CAST({round_ratio_sql('records_failed', 'records_checked', 2, scale=100)} AS DECIMAL(18,2)) AS failure_rate_pct,
       {status} AS status, NULL::TIMESTAMP AS checked_at
FROM (SELECT CAST(count(*) AS BIGINT) AS records_checked,
             CAST(sum(CASE WHEN {failed} THEN 1 ELSE 0 END) AS BIGINT) AS records_failed FROM {source})
"""


_RATE_STATUS = ("CASE WHEN records_checked > 0 AND records_failed * 100 < records_checked * 1 "
                "THEN 'PASS' ELSE 'FAIL' END")

DQ_NULL_RATE_SQL = with_ctes(
    MODEL_CTES, _check_sql("null_npi_rate", "staging", "stage_providers", "npi IS NULL", _RATE_STATUS)
)
DQ_NULL_RATE_RAW_SQL = _check_sql("null_npi_rate", "raw", "partd_raw", "Prscrbr_NPI IS NULL", _RATE_STATUS)
DQ_RECONCILIATION_SQL = with_ctes(
    MODEL_CTES,
    f"""
SELECT 'raw_to_staging_row_reconciliation' AS check_name, 'staging' AS layer, records_checked, records_failed,
       CAST({round_ratio_sql('records_failed', 'records_checked', 2, scale=100)} AS DECIMAL(18,2)) AS failure_rate_pct,
       CASE WHEN records_failed < 1000 THEN 'PASS' ELSE 'WARN' END AS status, NULL::TIMESTAMP AS checked_at
FROM (SELECT CAST((SELECT count(*) FROM partd_raw) AS BIGINT) AS records_checked,
             CAST(abs((SELECT count(*) FROM partd_raw) - (SELECT count(*) FROM stage_claims)) AS BIGINT) AS records_failed)
""",
)
FACT_LOSS_CHECK_SQL = with_ctes(
    {
        **MODEL_CTES,
        "reach": """
SELECT c.*, (c.drug_name IS NOT NULL AND c.generic_name IS NOT NULL
             AND EXISTS (SELECT 1 FROM dim_provider p WHERE p.npi = c.npi)) AS reaches
FROM stage_claims c""",
    },
    _check_sql("fact_row_loss", "fact", "reach", "NOT reaches",
               "CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'WARN' END"),
)
FACT_MULTIPLICATION_CHECK_SQL = with_ctes(
    {
        **MODEL_CTES,
        "rows_per_npi": "SELECT npi, count(*) AS k FROM dim_provider GROUP BY npi",
        "reach": """
SELECT r.k FROM stage_claims c JOIN rows_per_npi r ON c.npi = r.npi
WHERE c.drug_name IS NOT NULL AND c.generic_name IS NOT NULL""",
    },
    _check_sql("fact_row_multiplication", "fact", "reach", "k > 1",
               "CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'WARN' END"),
)

DQ_SCORECARD_SQL = """
SELECT check_name, layer, records_checked, records_failed, failure_rate_pct, status, checked_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY check_name
    ORDER BY checked_at DESC,
             CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 WHEN 'PASS' THEN 2 ELSE 3 END, status,
             records_failed DESC NULLS FIRST, records_checked DESC, layer) AS rn
  FROM dq_results
) WHERE rn = 1
"""

# Name of the view under which the scorecard is registered.
SCORECARD_VIEW = "v_dq_pipeline_scorecard"


def null_rate_check(m: PrescriberModel, checked_at=None) -> DataFrame:
    return quality.null_rate(m.stage_providers, "npi", "null_npi_rate", "staging", checked_at=checked_at)


def negative_cost_check(m: PrescriberModel, checked_at=None) -> DataFrame:
    marked = m.stage_claims.withColumn("negative", F.col("total_drug_cost") < 0)
    return quality.no_violations(staged_totals(marked, m.dim_provider, ["negative"]), F.col("negative"),
                                 "negative_drug_cost", "fact", checked_at=checked_at, records="records")


def reconciliation_check(m: PrescriberModel, claims: DataFrame | None = None, checked_at=None) -> DataFrame:
    claims = m.stage_claims if claims is None else claims
    return quality.reconcile(m.raw, claims, "raw_to_staging_row_reconciliation", "staging", checked_at=checked_at)


def dq_null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged providers without an id (PASS below 1%)."""
    return null_rate_check(PrescriberModel(spark, tables_dir))


def dq_null_rate_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The null-id check over the landed records, where missing ids occur."""
    raw = PrescriberModel(spark, tables_dir).raw
    return quality.null_rate(raw, "Prscrbr_NPI", "null_npi_rate", "raw")


def dq_negative_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a negative drug cost, zero tolerance."""
    return negative_cost_check(PrescriberModel(spark, tables_dir))


def dq_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between landed records and staged claims, warned above 1000 rows."""
    return reconciliation_check(PrescriberModel(spark, tables_dir))


def fact_loss_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged claims that never reach the fact (missing drug name or provider)."""
    m = PrescriberModel(spark, tables_dir)
    claims = m.stage_claims
    known = m.dim_provider.select("npi").distinct().withColumn("__known", F.lit(True))
    marked = claims.join(known, "npi", "left")
    lost = F.col("drug_name").isNull() | F.col("generic_name").isNull() | F.col("__known").isNull()
    return quality.no_violations(marked, lost, "fact_row_loss", "fact", fail_status="WARN")


def fact_multiplication_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged claims that the fact repeats because their provider id has
    several staged rows (variants), each of which the claim joins."""
    m = PrescriberModel(spark, tables_dir)
    rows_per_npi = m.dim_provider.groupBy("npi").agg(F.count(F.lit(1)).alias("__k"))
    reaching = m.stage_claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull()).join(
        rows_per_npi, "npi"
    )
    return quality.no_violations(reaching, F.col("__k") > 1, "fact_row_multiplication", "fact", fail_status="WARN")


def dq_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register and return the scorecard: latest result per check name."""
    quality.scorecard(read_table(spark, tables_dir, "dq_results")).createOrReplaceTempView(SCORECARD_VIEW)
    return spark.table(SCORECARD_VIEW)


def log_checks(spark: SparkSession, m: PrescriberModel, log_path: str) -> DataFrame:
    """Run the three standard checks, append them with the time of the run to
    the log at ``log_path``, and return the appended rows. Earlier rows are
    never rewritten."""
    now = quality.run_time()
    shared_dir(spark)
    rows = (
        null_rate_check(m, now)
        .unionByName(negative_cost_check(m, checked_at=now))
        .unionByName(reconciliation_check(m, checked_at=now))
        .coalesce(1)
        .checkpoint()
    )
    append_rows(rows, log_path)
    return rows


def dq_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the three standard checks to the quality log at ``log_path``.

    Without a path, a new log is started from ``dq_results``.
    """
    if log_path is None:
        log_path = f"{new_run_dir(spark, 'dq_log')}/dq_results"
        read_table(spark, tables_dir, "dq_results").select(*quality.CHECK_COLUMNS).write.parquet(log_path)
    return log_checks(spark, PrescriberModel(spark, tables_dir), log_path)


def load_drift(spark: SparkSession, tables_dir: str, limit: float = 0.1, warehouse: str | None = None) -> DataFrame:
    """Warn of data years whose measures are distributed unlike those of the years before.

    Only sketches of a year are kept, in ``warehouse`` if given, and later calls
    read no records of years that have them.
    """
    run = Run(spark, warehouse or new_run_dir(spark, "load_drift"), "load_drift")
    previous = published_parts(spark, run.warehouse).get("year_sketches", [])
    claims = PrescriberModel(spark, tables_dir).stage_claims
    if previous:
        known = [row[0] for row in read_parts(spark, previous).select("reporting_year").distinct().collect()]
        claims = claims.filter(~F.col("reporting_year").isin(known))
    sketches = run.add_part("year_sketches", drift.summarise(claims, [name for name, _, _ in MEASURES], "reporting_year"), previous)
    run.publish()
    return drift.drift(sketches, "reporting_year", limit)
