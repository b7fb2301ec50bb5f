"""Clustered fact layout and the slice query it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir, shared_dir
from rxledger.operators.layout import Run, clustered_file_count, published_tables
from rxledger.operators.lookup_layout import write_for_lookups
from rxledger.plans import model, reports
from rxledger.plans.warehouse import PrescriberModel

CLUSTER_KEYS = ("state", "specialty")
LOOKUP_KEYS = ("npi", "drug_name", "state", "specialty")


def write_clustered_fact(spark: SparkSession, m: PrescriberModel, run: Run, num_files: int | None = None) -> DataFrame:
    """Write the fact range-clustered by (state, specialty) into ``run``.

    The file count follows the landed row count (read from Parquet footers),
    which bounds the fact's size up to provider variants.
    """
    files = num_files or clustered_file_count(m.raw.count())
    return run.write_clustered("fct_claims", m.fact_claims, CLUSTER_KEYS, num_files=files)


def clustered_write(spark: SparkSession, tables_dir: str, num_files: int | None = None) -> DataFrame:
    """Lay the fact out by state and specialty; return the table read back."""
    run = Run(spark, new_run_dir(spark, "clustered_write"), "clustered_write")
    out = write_clustered_fact(spark, PrescriberModel(spark, tables_dir), run, num_files)
    run.publish()
    return out


def clustered_slice(spark: SparkSession, tables_dir: str, state: str = "NY", specialty: str = "Internal Medicine",
                    year: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Total cost and claims of one (state, specialty) slice of the fact.

    Reads the clustered fact published in ``warehouse``, where the scan skips
    files outside the slice. Without a warehouse, the slice's providers are
    chosen first and only their claims are joined; nothing is written.
    """
    if warehouse is not None:
        fact = spark.read.parquet(published_tables(spark, warehouse)["fct_claims"])
        return reports.slice_totals(fact, state, specialty, year)
    m = PrescriberModel(spark, tables_dir)
    providers = m.dim_provider.filter((F.col("state") == state) & (F.col("specialty") == specialty))
    claims = m.stage_claims.filter(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull())
    return reports.slice_totals(claims.join(providers, "npi"), state, specialty, year)


def lookup_layout(spark: SparkSession, tables_dir: str, rows_per_group: int = 1_000_000, warehouse: str | None = None) -> DataFrame:
    """Write the fact with drug names so that a filter on provider, drug, state or specialty alone skips most of it.

    A ``warehouse`` shows its readers the new table in place of the previous one.
    """
    shared_dir(spark)
    m = PrescriberModel(spark, tables_dir)
    run = Run(spark, warehouse or new_run_dir(spark, "lookup_layout"), "lookup_layout")
    fact = model.named_fact(m.stage_claims, m.dim_provider).checkpoint()
    write_for_lookups(fact, run.path("fct_lookup"), LOOKUP_KEYS, rows_per_group)
    run.carry("fct_lookup", run.path("fct_lookup"))
    run.publish()
    return spark.read.parquet(run.path("fct_lookup"))
