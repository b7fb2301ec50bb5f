"""Masked reads of the provider dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.masking import PRIVILEGED_ROLES, REDACTION_TEXT, apply_masks
from rxledger.sources.catalog import read_table

# Columns of the provider dimension protected by the name mask, and the roles
# allowed to read each in clear.
PROVIDER_POLICIES = {"provider_name": PRIVILEGED_ROLES}

MASK_PRIVILEGED_SQL = "SELECT npi, provider_name, specialty, state FROM provider_history"
MASK_RESTRICTED_SQL = (
    f"SELECT npi, '{REDACTION_TEXT}' AS provider_name, specialty, state FROM provider_history"
)


def read_provider_dimension(spark: SparkSession, tables_dir: str, role: str | None) -> DataFrame:
    """The stored provider dimension as ``role`` may see it.

    The mask sits directly above the scan, so every filter, join or view
    built on this read sees only what the role may see; stored data is
    unchanged.
    """
    dim = read_table(spark, tables_dir, "provider_history")
    return apply_masks(dim, PROVIDER_POLICIES, role)


def mask_privileged(spark: SparkSession, tables_dir: str, role: str = "DATA_ENGINEER") -> DataFrame:
    """Provider dimension under a privileged role: names in clear."""
    return read_provider_dimension(spark, tables_dir, role).select("npi", "provider_name", "specialty", "state")


def mask_restricted(spark: SparkSession, tables_dir: str, role: str | None = "analyst_restricted") -> DataFrame:
    """Provider dimension under any other role: names redacted."""
    return read_provider_dimension(spark, tables_dir, role).select("npi", "provider_name", "specialty", "state")
