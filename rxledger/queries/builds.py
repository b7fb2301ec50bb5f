"""The initial build and the periodic refresh as runnable jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.operators.changes import row_changes
from rxledger.operators.layout import Run, published_parts, read_parts, remove_old_runs
from rxledger.plans import jobs, model, staging, update, yearly
from rxledger.sources.catalog import landed_records, read_table, table_path


def full_build(spark: SparkSession, tables_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    """Run the whole initial build into a new warehouse; return its fact table."""
    tables = jobs.full_build(
        spark,
        landed_records(spark, tables_dir),
        new_run_dir(spark, "full_build"),
        quality_log=read_table(spark, tables_dir, "dq_results"),
        run_date=run_date,
    )
    return tables["fct_claims"]


def refresh_run(spark: SparkSession, tables_dir: str, year: int = 2023,
                as_of: _dt.date = _dt.date(2025, 5, 1), warehouse: str | None = None) -> DataFrame:
    """Refresh ``warehouse`` and return its new provider dimension.

    The dimension and log last published there are continued. A warehouse
    without any, or a new one if none is given, starts from ``provider_history``
    and ``dq_results``.
    """
    tables = jobs.refresh(
        spark,
        landed_records(spark, tables_dir),
        warehouse or new_run_dir(spark, "refresh_run"),
        year,
        as_of,
        dimension=read_table(spark, tables_dir, "provider_history"),
        quality_log=read_table(spark, tables_dir, "dq_results"),
    )
    return tables["dim_provider"]


def warehouse_replay(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the warehouse year by year and return its fact.

    Each claim carries the provider versions that were current when its year was
    loaded. With a ``warehouse`` the build goes on after its last published year.
    """
    warehouse = warehouse or new_run_dir(spark, "warehouse_replay")
    yearly.load_years(spark, landed_records(spark, tables_dir), warehouse)
    return read_parts(spark, published_parts(spark, warehouse)["fct_claims"])


def warehouse_cleanup(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Build the warehouse year by year, then remove all but the last ``keep`` runs.

    One more run is stopped before it is published, to show that its files go
    too. Returns, for each published run, its data year, whether it was kept,
    and the provider versions that can still be read from it.
    """
    warehouse = new_run_dir(spark, "warehouse_cleanup")
    runs = yearly.load_years(spark, landed_records(spark, tables_dir), warehouse)
    stopped = Run(spark, warehouse, "yearly")
    if runs:
        stopped.write("dim_provider", spark.read.parquet(runs[-1].tables["dim_provider"]))
    years = [spark.read.parquet(run.tables["loaded_years"]).agg({"data_year": "max"}).first()[0] for run in runs]
    kept = remove_old_runs([*runs, stopped], keep)
    rows = [(year, run in kept, spark.read.parquet(run.tables["dim_provider"]).count() if run in kept else None)
            for year, run in zip(years, runs)]
    return spark.createDataFrame(rows, "data_year int, kept boolean, dimension_rows bigint")


def warehouse_update(spark: SparkSession, tables_dir: str, year: int = 2024, as_of: _dt.date = _dt.date(2026, 5, 1),
                     warehouse: str | None = None) -> DataFrame:
    """Load the waiting files, renew the whole warehouse with them, and return its fact.

    A ``warehouse`` with a published run is continued. Otherwise landed records,
    load history, provider history and quality log start from the given tables,
    which are read where they are and not copied.
    """
    start = {update.LANDED: "partd_raw", update.HISTORY: "load_history", update.DIMENSION: "provider_history", update.QUALITY: "dq_results"}
    return update.update(
        spark, read_table(spark, tables_dir, "landing_csv"), warehouse or new_run_dir(spark, "warehouse_update"), year, as_of,
        start={name: table_path(tables_dir, table) for name, table in start.items()},
    )


def change_feed(spark: SparkSession, tables_dir: str,
                until: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """What changed in the fact between the records loaded before ``until`` and all of them.

    Publishes the fact of both, the later one together with the changes, which
    make the later fact out of the earlier one.
    """
    warehouse, landed = new_run_dir(spark, "change_feed"), landed_records(spark, tables_dir)
    before = None
    for raw in (landed.filter(F.col("loaded_at") < F.timestamp_micros(F.lit(int(until.timestamp() * 1_000_000)))), landed):
        run = Run(spark, warehouse, "change_feed")
        fact = run.write("fct_claims", model.named_fact(staging.stage_claims(raw), staging.stage_providers_latest(raw)))
        if before is not None:
            changed = run.write("fct_changes", row_changes(before, fact))
        run.publish()
        before = fact
    return changed
