"""Type 2 provider-dimension jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.operators import scd
from rxledger.operators.layout import Run
from rxledger.plans import providers
from rxledger.plans.staging import clean_providers, stage_providers_for_year
from rxledger.plans.warehouse import PrescriberModel
from rxledger.queries.sqltext import clean_sql, with_ctes
from rxledger.sources.catalog import read_table

DEFAULT_YEAR = 2023
DEFAULT_AS_OF = _dt.date(2025, 5, 1)
SEED_YEAR = 2017
SEED_AS_OF = _dt.date(2019, 5, 1)


def _source_sql(year: int) -> str:
    return f"""
SELECT DISTINCT CAST(trim(Prscrbr_NPI, ' ') AS BIGINT) AS npi,
  {clean_sql('Prscrbr_Last_Org_Name')} AS last_name, {clean_sql('Prscrbr_First_Name')} AS first_name,
  {clean_sql('Prscrbr_City', upper=True)} AS city, {clean_sql('Prscrbr_State_Abrvtn', upper=True)} AS state,
  {clean_sql('Prscrbr_Type')} AS specialty
FROM partd_raw WHERE Prscrbr_NPI IS NOT NULL AND data_year = {year}"""


def _expire_sql(null_safe: bool) -> str:
    diff = (
        "(NOT (t.specialty IS NOT DISTINCT FROM s.specialty) OR NOT (t.state IS NOT DISTINCT FROM s.state))"
        if null_safe
        else "(t.specialty <> s.specialty OR t.state <> s.state)"
    )
    return f"""
SELECT t.provider_key, t.npi, t.provider_name, t.specialty, t.state, t.effective_date,
  CASE WHEN hit THEN DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY ELSE t.expiry_date END::DATE AS expiry_date,
  CASE WHEN hit THEN false ELSE t.is_current END AS is_current
FROM (SELECT t.*, (t.is_current AND EXISTS (SELECT 1 FROM src s WHERE s.npi = t.npi AND {diff})) AS hit
      FROM provider_history t) t"""


_INSERT_SQL = f"""
SELECT CAST((SELECT max(provider_key) FROM provider_history)
            + row_number() OVER (ORDER BY npi, provider_name NULLS LAST, specialty NULLS LAST, state NULLS LAST) AS BIGINT) AS provider_key,
       npi, provider_name, specialty, state, DATE '{DEFAULT_AS_OF}' AS effective_date,
       DATE '9999-12-31' AS expiry_date, true AS is_current
FROM (SELECT s.npi, concat_ws(', ', s.last_name, s.first_name) AS provider_name, s.specialty, s.state
      FROM src s WHERE NOT EXISTS (SELECT 1 FROM expired e WHERE e.npi = s.npi AND e.is_current))"""

SCD2_EXPIRE_SQL = with_ctes({"src": _source_sql(DEFAULT_YEAR)}, _expire_sql(False))
SCD2_INSERT_SQL = with_ctes({"src": _source_sql(DEFAULT_YEAR), "expired": _expire_sql(False)}, _INSERT_SQL)
SCD2_APPLY_SQL = with_ctes(
    {"src": _source_sql(DEFAULT_YEAR), "expired": _expire_sql(False)},
    "SELECT * FROM expired UNION ALL " + _INSERT_SQL,
)
SCD2_APPLY_NULL_SAFE_SQL = with_ctes(
    {"src": _source_sql(DEFAULT_YEAR), "expired": _expire_sql(True)},
    "SELECT * FROM expired UNION ALL " + _INSERT_SQL,
)
SCD2_SEED_SQL = with_ctes(
    {"src": _source_sql(SEED_YEAR)},
    f"""
SELECT CAST(row_number() OVER (ORDER BY npi, provider_name NULLS LAST, specialty NULLS LAST, state NULLS LAST) AS BIGINT) AS provider_key,
       npi, provider_name, specialty, state, DATE '{SEED_AS_OF}' AS effective_date,
       DATE '9999-12-31' AS expiry_date, true AS is_current
FROM (SELECT npi, concat_ws(', ', last_name, first_name) AS provider_name, specialty, state FROM src)""",
)
SCD2_HISTORY_SQL = """
SELECT provider_key, npi, provider_name, specialty, effective_date, expiry_date, is_current
FROM provider_history
WHERE npi = (SELECT min(npi) FROM (SELECT npi FROM provider_history GROUP BY npi HAVING count(*) > 1))
"""
PROVIDER_AS_OF_SQL = """
SELECT provider_key, npi, provider_name, specialty, state FROM provider_history
WHERE effective_date <= DATE '2022-06-30' AND DATE '2022-06-30' <= expiry_date
"""
SCD2_INTEGRITY_CHECK_SQL = """
WITH k AS (
  SELECT npi, sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS cur, count(*) AS n,
         sum(CASE WHEN expiry_date < effective_date THEN 1 ELSE 0 END) AS inv
  FROM provider_history GROUP BY npi
), v AS (SELECT * FROM provider_history WHERE expiry_date >= effective_date),
o AS (
  SELECT a.npi, count(*) AS n FROM v a
  WHERE EXISTS (SELECT 1 FROM v b WHERE b.npi = a.npi AND b.provider_key <> a.provider_key
                AND b.effective_date <= a.expiry_date AND a.effective_date <= b.expiry_date)
  GROUP BY a.npi
)
SELECT npi, 'multiple_current' AS issue, CAST(cur AS BIGINT) AS row_count FROM k WHERE cur > 1
UNION ALL SELECT npi, 'no_current', CAST(n AS BIGINT) FROM k WHERE cur = 0
UNION ALL SELECT npi, 'inverted_interval', CAST(inv AS BIGINT) FROM k WHERE inv > 0
UNION ALL SELECT npi, 'overlap', CAST(n AS BIGINT) FROM o
"""


def _model(spark: SparkSession, tables_dir: str) -> PrescriberModel:
    return PrescriberModel(spark, tables_dir)


def _source(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    return stage_providers_for_year(_model(spark, tables_dir).raw, year)


def scd2_seed(spark: SparkSession, tables_dir: str, year: int = SEED_YEAR,
              as_of: _dt.date = SEED_AS_OF) -> DataFrame:
    """Seed the Type 2 provider dimension from one data year; write and return it."""
    run = Run(spark, new_run_dir(spark, "scd2_seed"), "scd2_seed")
    out = run.write("dim_provider", providers.seed(_source(spark, tables_dir, year), as_of))
    run.publish()
    return out


def scd2_expire(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The published dimension with changed current versions expired."""
    dim = read_table(spark, tables_dir, "provider_history")
    return providers.expire(dim, _source(spark, tables_dir, year), as_of)


def scd2_insert(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The new current versions a refresh of ``year`` inserts."""
    dim = read_table(spark, tables_dir, "provider_history")
    source = _source(spark, tables_dir, year)
    expired = providers.expire(dim, source, as_of).checkpoint(eager=True)
    return providers.insert(expired, source, as_of)


def _apply(spark: SparkSession, tables_dir: str, year: int, as_of: _dt.date, null_safe: bool, job: str) -> DataFrame:
    dim = read_table(spark, tables_dir, "provider_history")
    applied = providers.apply(dim, _source(spark, tables_dir, year), as_of, null_safe=null_safe)
    run = Run(spark, new_run_dir(spark, job), job)
    out = run.write("dim_provider", applied)
    run.publish()
    return out


def scd2_apply(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
               as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Apply one data year to the provider dimension as one new snapshot."""
    return _apply(spark, tables_dir, year, as_of, False, "scd2_apply")


def scd2_apply_null_safe(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                         as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As ``scd2_apply``, where a change to or from NULL also opens a version."""
    return _apply(spark, tables_dir, year, as_of, True, "scd2_apply_null_safe")


def scd2_history(spark: SparkSession, tables_dir: str, npi: int | None = None) -> DataFrame:
    """All versions of one provider (default: smallest id with several rows)."""
    return providers.history(read_table(spark, tables_dir, "provider_history"), npi)


def provider_as_of(spark: SparkSession, tables_dir: str, day: _dt.date = _dt.date(2022, 6, 30)) -> DataFrame:
    """Provider versions valid on ``day``."""
    dim = read_table(spark, tables_dir, "provider_history")
    return scd.as_of(dim, day).select("provider_key", "npi", "provider_name", "specialty", "state")


def scd2_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids whose history breaks Type 2 rules, one row per issue."""
    return scd.integrity_issues(read_table(spark, tables_dir, "provider_history"), "npi")


def scd2_replay_years(spark: SparkSession, tables_dir: str, first: int = SEED_YEAR, last: int = DEFAULT_YEAR) -> DataFrame:
    """Rebuild the history from scratch: seed the first year, apply each later
    year in order with an as-of date of May 1 two years later.

    The landed records are parsed once: the distinct cleansed provider
    tuples of every year are checkpointed, and each year's source is a
    filter of that small table. Each step's dimension is checkpointed too,
    so the lineage stays one step long.
    """
    staged = (
        clean_providers(_model(spark, tables_dir).raw, "data_year")
        .distinct()
        .checkpoint(eager=True)
    )

    def source(year: int) -> DataFrame:
        return staged.filter(F.col("data_year") == year).drop("data_year")

    dim = providers.seed(source(first), _dt.date(first + 2, 5, 1)).checkpoint(eager=True)
    for year in range(first + 1, last + 1):
        dim = providers.apply(dim, source(year), _dt.date(year + 2, 5, 1), staged_is_materialized=True)
        dim = dim.checkpoint(eager=True)
    run = Run(spark, new_run_dir(spark, "scd2_replay_years"), "scd2_replay_years")
    out = run.write("dim_provider", dim)
    run.publish()
    return out


def scd2_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider history with at most one version of each provider on any day. Removed versions are kept apart."""
    run = Run(spark, new_run_dir(spark, "scd2_repair"), "scd2_repair")
    kept, removed = scd.split_redundant(read_table(spark, tables_dir, "provider_history"), "provider_key", "npi")
    repaired = run.write("dim_provider", scd.close_overlaps(kept, "npi").select(*providers.DIMENSION_COLUMNS))
    run.write("removed_versions", removed)
    run.publish()
    return repaired
