"""The warehouse built one data year at a time.

Each year is one published run. It continues the dimensions that the year
before left and adds one part to the fact, whose claims carry the provider
versions that are current at that moment. Later runs neither read nor change
earlier parts. A build that stops goes on after the last published year.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import shared_dir
from rxledger.operators.layout import Run, clustered_file_count, published_parts, read_parts
from rxledger.plans import model, providers, staging
from rxledger.plans.jobs import CLUSTER_KEYS


def refresh_day(year: int) -> _dt.date:
    """The day on which the claims of a data year are loaded."""
    return _dt.date(year + 2, 5, 1)


def load_year(spark: SparkSession, raw: DataFrame, warehouse: str, year: int, rows_per_file: int = 500_000) -> Run:
    """Add one data year to the warehouse and publish it. The first year starts from empty tables.

    One task sorts and writes each file of the fact, so ``rows_per_file`` also sets how many tasks share that work.
    """
    previous = published_parts(spark, warehouse)
    run = Run(spark, warehouse, "yearly")
    landed = raw.filter(F.col("data_year") == year)
    staged, day = staging.stage_providers(landed), refresh_day(year)
    claims = run.write("stg_drug_claims", staging.stage_claims(landed))
    if previous:
        shared_dir(spark)
        staged = staged.checkpoint()  # read twice, to expire versions and to insert new ones
        versions = providers.apply(read_parts(spark, previous["dim_provider"]), staged, day, staged_is_materialized=True)
        drugs = model.extend_dim_drug(read_parts(spark, previous["dim_drug"]), claims)
        done = [row[0] for row in read_parts(spark, previous["loaded_years"]).collect()]
    else:
        versions, drugs, done = providers.seed(staged, day), model.dim_drug(claims), []
    versions, drugs = run.write("dim_provider", versions), run.write("dim_drug", drugs)
    fact = model.build_fact(claims, drugs, versions.filter("is_current"), keep=["provider_key"])
    files = clustered_file_count(claims.count(), rows_per_file, min_files=1)
    run.add_part("fct_claims", fact, previous.get("fct_claims", []), CLUSTER_KEYS, num_files=files)
    run.write("loaded_years", spark.createDataFrame([(y,) for y in [*done, year]], "data_year int").coalesce(1))
    run.publish()
    return run


def load_years(spark: SparkSession, raw: DataFrame, warehouse: str) -> list[Run]:
    """Load every data year of ``raw`` after the last one published, in order; return the runs."""
    previous = published_parts(spark, warehouse)
    last = read_parts(spark, previous["loaded_years"]).agg(F.max("data_year")).first()[0] if previous else None
    years = sorted(row[0] for row in raw.select(F.col("data_year").cast("int")).distinct().collect())
    return [load_year(spark, raw, warehouse, year) for year in years if last is None or year > last]
