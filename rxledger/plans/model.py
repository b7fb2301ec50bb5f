"""Dimensional model: provider and drug dimensions and the claims fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import display_name, generic_flag
from rxledger.operators.joins import salted_join
from rxledger.operators.keys import assign_keys, next_key
from rxledger.plans.providers import version_by_year

FACT_COLUMNS = (
    "npi",
    "drug_key",
    "state",
    "specialty",
    "claim_count",
    "beneficiary_count",
    "total_drug_cost",
    "total_day_supply",
    "reporting_year",
)

DRUG_COLUMNS = ("drug_key", "drug_name", "generic_name", "is_generic")


def dim_provider(staged_providers: DataFrame) -> DataFrame:
    """Type 1 provider dimension: one row per staged provider row."""
    return staged_providers.select(
        "npi",
        display_name("last_name", "first_name").alias("provider_name"),
        "specialty",
        "state",
    )


def drug_pairs(claims: DataFrame) -> DataFrame:
    """Distinct (brand, generic) pairs; NULL names are kept and compare equal."""
    return claims.select("drug_name", "generic_name").distinct()


def dim_drug(claims: DataFrame, start: int = 1) -> DataFrame:
    """Drug dimension with a generic flag and keys ``start..`` in name order."""
    pairs = drug_pairs(claims).withColumn("is_generic", generic_flag("drug_name", "generic_name"))
    return assign_keys(pairs, "drug_key", ["drug_name", "generic_name"], start=start).select(*DRUG_COLUMNS)


def extend_dim_drug(prior: DataFrame, claims: DataFrame) -> DataFrame:
    """Add the pairs of ``claims`` missing from ``prior`` without renumbering.

    New pairs get keys above the prior maximum, in name order.
    """
    fresh = _missing_pairs(drug_pairs(claims), prior)
    added = assign_keys(
        fresh.withColumn("is_generic", generic_flag("drug_name", "generic_name")),
        "drug_key",
        ["drug_name", "generic_name"],
        start=next_key(prior, "drug_key"),
    )
    return prior.select(*DRUG_COLUMNS).unionByName(added.select(*DRUG_COLUMNS))


def _missing_pairs(pairs: DataFrame, prior: DataFrame) -> DataFrame:
    p = pairs.alias("p")
    d = prior.select("drug_name", "generic_name").alias("d")
    cond = F.col("p.drug_name").eqNullSafe(F.col("d.drug_name")) & F.col("p.generic_name").eqNullSafe(
        F.col("d.generic_name")
    )
    return p.join(d, cond, "left_anti").select("p.drug_name", "p.generic_name")


def build_fact(claims: DataFrame, drugs: DataFrame, providers: DataFrame, null_safe: bool = False,
               salt_buckets: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Claims fact: drug surrogate key looked up, provider state and specialty
    copied in.

    A claim joins the drug row with both names equal and non-NULL (claims
    with a NULL name drop out) and every ``providers`` row with its npi, so
    it appears once per matching provider row. Spark chooses both joins from
    measured sizes, and adaptive execution splits a skewed hot id.

    With ``null_safe`` the drug lookup matches NULL names too, so claims
    with a missing brand or generic name keep their place in the fact.
    ``salt_buckets`` splits every provider id over that many tasks
    explicitly, for sessions without adaptive skew-join handling. ``keep``
    names further columns of ``providers``, which come first in the fact.
    """
    drug_side = drugs.select("drug_key", "drug_name", "generic_name")
    if null_safe:
        d = drug_side.withColumnsRenamed({"drug_name": "__d_name", "generic_name": "__d_generic"})
        cond = claims["drug_name"].eqNullSafe(d["__d_name"]) & claims["generic_name"].eqNullSafe(d["__d_generic"])
        with_key = claims.join(d, cond, "inner").drop("__d_name", "__d_generic")
    else:
        with_key = claims.join(drug_side, ["drug_name", "generic_name"], "inner")
    provider_side = providers.select("npi", "state", "specialty", *keep)
    if salt_buckets and salt_buckets > 1:
        fact = salted_join(with_key, provider_side, "npi", salt_buckets)
    else:
        fact = with_key.join(provider_side, "npi", "inner")
    return fact.select(*keep, *FACT_COLUMNS)


def fact_as_of(claims: DataFrame, dim: DataFrame) -> DataFrame:
    """Every claim with both drug names, and the provider version valid when its year was loaded.

    Claims whose provider had no valid version keep their place, with NULLs.
    """
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    years = claims.agg(F.min("reporting_year"), F.max("reporting_year")).first()
    versions = version_by_year(dim, *(year or 0 for year in years))
    return named.join(versions, ["npi", "reporting_year"], "left").select(
        "npi", "drug_name", "generic_name", "provider_key", "state", "specialty", "claim_count", "beneficiary_count",
        "total_drug_cost", "total_day_supply", "reporting_year",
    )


def named_fact(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """The claims fact with the names of the drug in place of its key: claims once per provider row of their id."""
    named = claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    return named.join(providers.select("npi", "state", "specialty"), "npi").select(
        "npi", "drug_name", "generic_name", "state", "specialty", "claim_count", "beneficiary_count", "total_drug_cost",
        "total_day_supply", "reporting_year",
    )
