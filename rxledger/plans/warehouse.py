"""The whole prescriber model over one landing table, built lazily once.

``PrescriberModel`` names each layer of the warehouse. Every layer is a lazy
DataFrame except the drug dimension, whose surrogate keys are frozen by a
checkpoint when first used so that every layer sees the same keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rxledger.plans import model, staging
from rxledger.sources.catalog import landed_records, read_table


class PrescriberModel:
    """Staging, dimensions and fact derived from ``partd_raw`` in ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._raw = raw

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else landed_records(self.spark, self.root)

    @cached_property
    def stage_providers(self) -> DataFrame:
        return staging.stage_providers(self.raw)

    @cached_property
    def stage_claims(self) -> DataFrame:
        return staging.stage_claims(self.raw)

    @cached_property
    def stage_providers_latest(self) -> DataFrame:
        return staging.stage_providers_latest(self.raw)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return model.dim_provider(self.stage_providers)

    @cached_property
    def dim_drug(self) -> DataFrame:
        return model.dim_drug(self.stage_claims)

    @cached_property
    def fact_claims(self) -> DataFrame:
        return model.build_fact(self.stage_claims, self.dim_drug, self.dim_provider)

    @cached_property
    def provider_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "provider_history")

    def fact_against(self, providers: DataFrame) -> DataFrame:
        """The fact built against another provider table (npi, state, specialty)."""
        return model.build_fact(self.stage_claims, self.dim_drug, providers)
