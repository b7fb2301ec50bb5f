"""Staging jobs and profiles of the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.operators.cleanse import update_where
from rxledger.operators.layout import Run
from rxledger.operators.ranking import first_per_key
from rxledger.plans import staging
from rxledger.plans.warehouse import PrescriberModel
from rxledger.queries.sqltext import clean_sql, number_sql, with_ctes
from rxledger.sources.catalog import LANDING_COLUMNS, landed_records

STAGE_PROVIDERS_SQL = f"""
SELECT DISTINCT
  CAST(trim(Prscrbr_NPI, ' ') AS BIGINT) AS npi,
  {clean_sql('Prscrbr_Last_Org_Name')} AS last_name,
  {clean_sql('Prscrbr_First_Name')} AS first_name,
  {clean_sql('Prscrbr_City', upper=True)} AS city,
  {clean_sql('Prscrbr_State_Abrvtn', upper=True)} AS state,
  {clean_sql('Prscrbr_Type')} AS specialty
FROM partd_raw
WHERE Prscrbr_NPI IS NOT NULL
"""

STAGE_CLAIMS_SQL = f"""
SELECT
  CAST(trim(Prscrbr_NPI, ' ') AS BIGINT) AS npi,
  {clean_sql('Brnd_Name', upper=True)} AS drug_name,
  {clean_sql('Gnrc_Name', upper=True)} AS generic_name,
  {number_sql('Tot_Benes', 'BIGINT')} AS beneficiary_count,
  {number_sql('Tot_Clms', 'BIGINT')} AS claim_count,
  CAST({number_sql('Tot_30day_Fills', 'DOUBLE')} AS DOUBLE) AS total_30_day_fills,
  {number_sql('Tot_Day_Suply', 'BIGINT')} AS total_day_supply,
  CAST({number_sql('Tot_Drug_Cst', 'DECIMAL(18,2)')} AS DECIMAL(18,2)) AS total_drug_cost,
  CAST(data_year AS INTEGER) AS reporting_year
FROM partd_raw
WHERE Prscrbr_NPI IS NOT NULL AND Brnd_Name IS NOT NULL
"""

STAGE_PROVIDERS_LATEST_SQL = f"""
SELECT npi, last_name, first_name, city, state, specialty FROM (
  SELECT
    CAST(trim(Prscrbr_NPI, ' ') AS BIGINT) AS npi,
    {clean_sql('Prscrbr_Last_Org_Name')} AS last_name,
    {clean_sql('Prscrbr_First_Name')} AS first_name,
    {clean_sql('Prscrbr_City', upper=True)} AS city,
    {clean_sql('Prscrbr_State_Abrvtn', upper=True)} AS state,
    {clean_sql('Prscrbr_Type')} AS specialty,
    row_number() OVER (PARTITION BY CAST(trim(Prscrbr_NPI, ' ') AS BIGINT)
                       ORDER BY data_year DESC, loaded_at DESC, src_file DESC, src_line DESC) AS rn
  FROM partd_raw WHERE Prscrbr_NPI IS NOT NULL
) WHERE rn = 1
"""

LAYER_COUNTS_SQL = with_ctes(
    {"sp": STAGE_PROVIDERS_SQL, "sc": STAGE_CLAIMS_SQL},
    """
SELECT 'raw_partd_prescribers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM partd_raw
UNION ALL SELECT 'stg_prescribers', CAST(count(*) AS BIGINT) FROM sp
UNION ALL SELECT 'stg_drug_claims', CAST(count(*) AS BIGINT) FROM sc
""",
)

KEY_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(Prscrbr_NPI) AS BIGINT) AS non_null_npis,
       CAST(count(DISTINCT Prscrbr_NPI) AS BIGINT) AS unique_providers_loaded,
       CAST(count(*) - count(Prscrbr_NPI) AS BIGINT) AS null_npi_count
FROM partd_raw
"""

RAW_RELOAD_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY loaded_at) AS rn FROM partd_raw
) WHERE rn = 1
"""

_MEASURE_FIELDS = [
    ("beneficiary_count", "Tot_Benes"),
    ("claim_count", "Tot_Clms"),
    ("total_30_day_fills", "Tot_30day_Fills"),
    ("total_day_supply", "Tot_Day_Suply"),
    ("total_drug_cost", "Tot_Drug_Cst"),
]

SUPPRESSION_PROFILE_SQL = (
    "SELECT measure, reason, CAST(count(*) AS BIGINT) AS row_count FROM (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS measure,
  CASE WHEN {f} IS NULL OR trim({f}, ' ') = '' THEN 'null'
       WHEN regexp_full_match(trim({f}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN NULL
       WHEN trim({f}, ' ') = '*' THEN 'suppressed'
       ELSE 'invalid' END AS reason
FROM partd_raw WHERE Prscrbr_NPI IS NOT NULL AND Brnd_Name IS NOT NULL"""
        for m, f in _MEASURE_FIELDS
    )
    + "\n) WHERE reason IS NOT NULL GROUP BY measure, reason"
)

STAGED_SPECIALTY_OVERRIDE_SQL = with_ctes(
    {"sp": STAGE_PROVIDERS_SQL},
    """
SELECT npi, last_name, first_name, city, state,
       CASE WHEN npi = (SELECT min(npi) FROM sp) THEN 'Data Engineering' ELSE specialty END AS specialty
FROM sp
""",
)

PROVIDER_CHANGES_BY_YEAR_SQL = f"""
WITH t AS (
  SELECT DISTINCT CAST(trim(Prscrbr_NPI, ' ') AS BIGINT) AS npi, CAST(data_year AS INTEGER) AS data_year,
    {clean_sql('Prscrbr_State_Abrvtn', upper=True)} AS state, {clean_sql('Prscrbr_Type')} AS specialty
  FROM partd_raw WHERE Prscrbr_NPI IS NOT NULL
), y AS (
  SELECT npi, data_year, lag(data_year) OVER (PARTITION BY npi ORDER BY data_year) AS previous_year
  FROM (SELECT DISTINCT npi, data_year FROM t)
)
SELECT t.npi, t.data_year, t.state, t.specialty, y.previous_year
FROM t JOIN y ON t.npi = y.npi AND t.data_year = y.data_year
WHERE y.previous_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t p WHERE p.npi = t.npi AND p.data_year = y.previous_year
                  AND p.state IS NOT DISTINCT FROM t.state AND p.specialty IS NOT DISTINCT FROM t.specialty)
"""

PROVIDER_VARIANTS_SQL = with_ctes(
    {"sp": STAGE_PROVIDERS_SQL},
    "SELECT npi, CAST(count(*) AS BIGINT) AS variant_rows FROM sp GROUP BY npi HAVING count(*) > 1",
)

PROVIDERS_PER_STATE_EXACT_SQL = with_ctes(
    {"sp": STAGE_PROVIDERS_SQL},
    "SELECT state, CAST(count(DISTINCT npi) AS BIGINT) AS approx_providers FROM sp GROUP BY state",
)


def stage_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged provider table and return it."""
    run = Run(spark, new_run_dir(spark, "stage_providers"), "stage_providers")
    out = run.write("stg_prescribers", PrescriberModel(spark, tables_dir).stage_providers)
    run.publish()
    return out


def stage_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged claims table and return it."""
    run = Run(spark, new_run_dir(spark, "stage_claims"), "stage_claims")
    out = run.write("stg_drug_claims", PrescriberModel(spark, tables_dir).stage_claims)
    run.publish()
    return out


def stage_providers_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged provider row per id, from its most recent landed record."""
    return PrescriberModel(spark, tables_dir).stage_providers_latest


def staged_specialty_override(spark: SparkSession, tables_dir: str, npi: int | None = None,
                              specialty: str = "Data Engineering") -> DataFrame:
    """Set one provider's specialty in the staged providers; write the new snapshot.

    ``npi`` defaults to the smallest staged id.
    """
    staged = PrescriberModel(spark, tables_dir).stage_providers
    if npi is None:
        target = staged.agg(F.min("npi").alias("target"))
        marked = staged.join(F.broadcast(target), staged["npi"] == target["target"], "left")
        hit = F.col("target").isNotNull()
    else:
        marked, hit = staged, F.col("npi") == F.lit(npi)
    updated = update_where(marked, hit, {"specialty": specialty})
    run = Run(spark, new_run_dir(spark, "staged_specialty_override"), "staged_specialty_override")
    out = run.write("stg_prescribers", updated.select(*staging.PROVIDER_COLUMNS))
    run.publish()
    return out


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the landing table and both staged tables."""
    m = PrescriberModel(spark, tables_dir)

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return (
        count_of("raw_partd_prescribers", m.raw)
        .unionByName(count_of("stg_prescribers", m.stage_providers))
        .unionByName(count_of("stg_drug_claims", m.stage_claims))
    )


def _profile(raw: DataFrame, distinct_expr) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count("Prscrbr_NPI").cast("bigint").alias("non_null_npis"),
        distinct_expr.cast("bigint").alias("unique_providers_loaded"),
    ).withColumn("null_npi_count", (F.col("total_records") - F.col("non_null_npis")).cast("bigint"))


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, non-null, exact distinct and null counts of the landed id text."""
    return _profile(landed_records(spark, tables_dir), F.count_distinct("Prscrbr_NPI"))


def key_profile_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """As ``key_profile`` with a HyperLogLog++ distinct estimate (relative sd ``rsd``)."""
    return _profile(landed_records(spark, tables_dir), F.approx_count_distinct("Prscrbr_NPI", rsd))


def providers_per_state_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct provider ids per staged state (NULL is a group)."""
    staged = PrescriberModel(spark, tables_dir).stage_providers
    return staged.groupBy("state").agg(F.approx_count_distinct("npi", rsd).cast("bigint").alias("approx_providers"))


def raw_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` landed records: id, names, brand, claims and cost, untouched."""
    cols = ["Prscrbr_NPI", "Prscrbr_Last_Org_Name", "Prscrbr_First_Name", "Brnd_Name", "Tot_Clms", "Tot_Drug_Cst"]
    return landed_records(spark, tables_dir).select(*cols).limit(n)


def raw_reload_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per (src_file, src_line): its earliest load."""
    raw = landed_records(spark, tables_dir)
    dedup = first_per_key(raw, ["src_file", "src_line"], [F.col("loaded_at")])
    return dedup.select(*LANDING_COLUMNS, "src_file", "src_line", "data_year", "loaded_at")


def suppression_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of staged measure values set to 0 although not a number, by reason."""
    return staging.suppression_profile(landed_records(spark, tables_dir))


def provider_changes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider (state, specialty) tuples new against the provider's previous data year."""
    from rxledger.operators.scd import new_versions_by_period

    cleaned = staging.clean_providers(landed_records(spark, tables_dir), "data_year")
    tuples = cleaned.select("npi", F.col("data_year").cast("int").alias("data_year"), "state", "specialty")
    return new_versions_by_period(tuples, "npi", "data_year", ["state", "specialty"], "previous_year")


def provider_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids with more than one staged row, and how many.

    Each such row joins every claim of the id, so these ids multiply fact
    rows and, in the spend ranking, their spend by the square of the count.
    """
    staged = PrescriberModel(spark, tables_dir).stage_providers
    return staged.groupBy("npi").agg(F.count(F.lit(1)).cast("bigint").alias("variant_rows")).filter(
        F.col("variant_rows") > 1
    )
