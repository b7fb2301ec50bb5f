"""Staging: typed and cleansed views of the landed prescriber records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.numeric import DECIMAL_TEXT, safe_number
from rxledger.functions.text import clean_text, has_key, strict_key
from rxledger.operators.cleanse import require
from rxledger.operators.ranking import latest_per_key

PROVIDER_COLUMNS = ("npi", "last_name", "first_name", "city", "state", "specialty")

CLAIM_COLUMNS = (
    "npi",
    "drug_name",
    "generic_name",
    "beneficiary_count",
    "claim_count",
    "total_30_day_fills",
    "total_day_supply",
    "total_drug_cost",
    "reporting_year",
)

# Money is kept exact: two decimals, summed without binary rounding.
MONEY = "decimal(18,2)"

# Staged measure, its landed field and its type.
MEASURES = (
    ("beneficiary_count", "Tot_Benes", "bigint"),
    ("claim_count", "Tot_Clms", "bigint"),
    ("total_30_day_fills", "Tot_30day_Fills", "double"),
    ("total_day_supply", "Tot_Day_Suply", "bigint"),
    ("total_drug_cost", "Tot_Drug_Cst", MONEY),
)


def provider_fields() -> dict[str, F.Column]:
    """Cleansed provider columns computed from one landed record."""
    return {
        "npi": strict_key("Prscrbr_NPI"),
        "last_name": clean_text("Prscrbr_Last_Org_Name"),
        "first_name": clean_text("Prscrbr_First_Name"),
        "city": clean_text("Prscrbr_City", upper=True),
        "state": clean_text("Prscrbr_State_Abrvtn", upper=True),
        "specialty": clean_text("Prscrbr_Type"),
    }


def clean_providers(raw: DataFrame, *keep: str) -> DataFrame:
    """Every landed record with an id, as cleansed provider columns.

    The id filter tests the landed value before trimming; a non-integer id
    fails the job. ``keep`` carries extra landed columns through.
    """
    fields = provider_fields()
    return require(raw, ["Prscrbr_NPI"]).select(
        *[fields[c].alias(c) for c in PROVIDER_COLUMNS], *keep
    )


def stage_providers(raw: DataFrame) -> DataFrame:
    """One row per distinct cleansed provider tuple (NULLs compare equal).

    A provider with variants (two cities, a renamed practice, another
    state) keeps one row per variant.
    """
    return clean_providers(raw).distinct()


def stage_providers_latest(raw: DataFrame) -> DataFrame:
    """One row per provider id, from its most recent landed record.

    Most recent means the latest data year, then load time, then file name,
    then line number.
    """
    cleaned = clean_providers(raw, "data_year", "loaded_at", "src_file", "src_line")
    order = [F.col("data_year"), F.col("loaded_at"), F.col("src_file"), F.col("src_line")]
    latest = latest_per_key(cleaned, ["npi"], order)
    return latest.select(*PROVIDER_COLUMNS)


def stage_claims(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed claim rows: one per landed record with an id and a brand.

    Both filters test the landed value (a blank brand passes and becomes
    NULL). Suppressed, missing or malformed measures become 0, so totals
    understate; ``suppression_profile`` shows by how much. ``keep`` carries
    extra landed columns through.
    """
    measures = {name: safe_number(field, dtype, 0).alias(name) for name, field, dtype in MEASURES}
    # The filter reads the id even where a query drops it, so that a bad one always fails.
    return require(raw, ["Prscrbr_NPI", "Brnd_Name"]).filter(has_key("Prscrbr_NPI")).select(
        F.trim("Prscrbr_NPI").cast("bigint").alias("npi"),
        clean_text("Brnd_Name", upper=True).alias("drug_name"),
        clean_text("Gnrc_Name", upper=True).alias("generic_name"),
        measures["beneficiary_count"],
        measures["claim_count"],
        measures["total_30_day_fills"],
        measures["total_day_supply"],
        measures["total_drug_cost"],
        F.col("data_year").cast("int").alias("reporting_year"),
        *keep,
    )


def suppression_profile(raw: DataFrame) -> DataFrame:
    """Measure values staged as 0 although the field held no number.

    ``null`` is a NULL or all-space field, ``suppressed`` the ``*`` marker,
    ``invalid`` any other text. One row per (measure, reason) that occurs.
    """
    kept = require(raw, ["Prscrbr_NPI", "Brnd_Name"])
    reasons = []
    for name, field, _ in MEASURES:
        trimmed = F.trim(F.col(field))
        reason = (
            F.when(F.col(field).isNull() | (trimmed == ""), F.lit("null"))
            .when(trimmed.rlike(DECIMAL_TEXT), F.lit(None))
            .when(trimmed == "*", F.lit("suppressed"))
            .otherwise(F.lit("invalid"))
        )
        reasons.append(F.struct(F.lit(name).alias("measure"), reason.alias("reason")))
    exploded = kept.select(F.explode(F.array(*reasons)).alias("r")).select("r.measure", "r.reason")
    return (
        exploded.filter(F.col("reason").isNotNull())
        .groupBy("measure", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def stage_providers_for_year(raw: DataFrame, year: int) -> DataFrame:
    """Staged providers of one data year (the source of a Type 2 refresh)."""
    return stage_providers(raw.filter(F.col("data_year") == year))
