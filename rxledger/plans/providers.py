"""The Type 2 provider dimension: the generic SCD2 operators bound to the
provider columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import display_name
from rxledger.operators import scd

DIMENSION_COLUMNS = (
    "provider_key",
    "npi",
    "provider_name",
    "specialty",
    "state",
    "effective_date",
    "expiry_date",
    "is_current",
)
TRACKED = ("specialty", "state")
_VERSION_ORDER = ("npi", "provider_name", "specialty", "state")


def as_versions(staged: DataFrame) -> DataFrame:
    """Staged providers as dimension attributes (npi, display name, specialty, state)."""
    return staged.select("npi", display_name("last_name", "first_name").alias("provider_name"), "specialty", "state")


def seed(staged: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Every staged provider row becomes a current version from ``as_of``."""
    seeded = scd.seed(as_versions(staged), "provider_key", _VERSION_ORDER, as_of,
                      ["npi", "provider_name", "specialty", "state"])
    return seeded.select(*DIMENSION_COLUMNS)


def expire(dim: DataFrame, staged: DataFrame, as_of: _dt.date | str, null_safe: bool = False) -> DataFrame:
    """Close current versions whose specialty or state changed in ``staged``."""
    return scd.expire(dim.select(*DIMENSION_COLUMNS), staged, "npi", TRACKED, as_of, null_safe=null_safe)


def insert(expired: DataFrame, staged: DataFrame, as_of: _dt.date | str, cheap_inputs: bool = False) -> DataFrame:
    """New current versions for staged ids with no current version left."""
    added = scd.insert(expired, as_versions(staged), "provider_key", "npi",
                       ["npi", "provider_name", "specialty", "state"], _VERSION_ORDER, as_of,
                       cheap_inputs=cheap_inputs)
    return added.select(*DIMENSION_COLUMNS)


def apply(dim: DataFrame, staged: DataFrame, as_of: _dt.date | str, null_safe: bool = False,
          checkpoint: bool = True, staged_is_materialized: bool = False) -> DataFrame:
    """Expire, then insert; one new snapshot holding both.

    The expired snapshot is checkpointed so that the insertion's key offset
    and its anti join read the same rows, and so repeated applications do not
    grow the lineage.
    """
    expired = expire(dim, staged, as_of, null_safe=null_safe)
    if checkpoint:
        expired = expired.checkpoint(eager=True)
    cheap = checkpoint and staged_is_materialized
    return expired.unionByName(insert(expired, staged, as_of, cheap_inputs=cheap))


def history(dim: DataFrame, npi: int | None = None) -> DataFrame:
    """All versions of one provider; by default the smallest id with several rows."""
    if npi is None:
        target = (
            dim.groupBy("npi").count().filter(F.col("count") > 1).agg(F.min("npi").alias("__target"))
        )
        chosen = dim.join(F.broadcast(target), dim["npi"] == target["__target"])
    else:
        chosen = dim.filter(F.col("npi") == F.lit(npi))
    return chosen.select("provider_key", "npi", "provider_name", "specialty", "effective_date", "expiry_date",
                         "is_current")


def version_by_year(dim: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The version of each provider that was valid when a data year was loaded, on May 1 two years later.

    One row per id and year that has one. Of several valid versions, the one
    that started last counts, then the one with the greatest key. Every version
    is spread over the years it covers, so that claims find theirs by equality.
    """
    day_of = lambda date: F.make_date(F.year(date), F.lit(5), F.lit(1))
    first = F.year("effective_date") - 2 + (F.col("effective_date") > day_of("effective_date")).cast("int")
    last = F.year("expiry_date") - 2 - (F.col("expiry_date") < day_of("expiry_date")).cast("int")
    first, last = F.greatest(first, F.lit(first_year)), F.least(last, F.lit(last_year))
    covered = dim.withColumn("reporting_year", F.explode(F.when(first <= last, F.sequence(first, last))))
    return covered.groupBy("npi", "reporting_year").agg(
        F.max_by(F.struct("provider_key", "state", "specialty"), F.struct("effective_date", "provider_key")).alias("v")
    ).select("npi", "reporting_year", "v.*")
