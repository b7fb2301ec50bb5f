"""Yearly drug totals kept current load by load.

A load is what one source file brought on one day. The sums of each load are
stored once, as a part of a growing table. The report adds up the sums of the
loads that count, so a new load reads only its own records, and a file is
withdrawn by no longer counting its loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.operators.layout import Run, published_parts, read_parts
from rxledger.plans import staging
from rxledger.plans.reports import SPEND

_LOAD = ["src_file", "load_date"]


def add_loads(spark: SparkSession, raw: DataFrame, warehouse: str) -> int:
    """Add the loads of ``raw`` that do not count yet, in one published run; return how many there were."""
    previous = published_parts(spark, warehouse)
    dated = raw.withColumn("load_date", F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())))
    loads = dated.select(*_LOAD).distinct()
    counting = read_parts(spark, previous["counting_loads"]) if previous else None
    run = Run(spark, warehouse, "running_report")
    new = loads if counting is None else loads.join(counting, _LOAD, "left_anti")
    new = run.write("new_loads", new.withColumn("run_id", F.lit(run.run_id)))
    added = new.count()
    if added:
        claims = staging.stage_claims(dated.join(new, _LOAD, "left_semi"), *_LOAD)
        sums = claims.groupBy(*_LOAD, "drug_name", "reporting_year").agg(
            F.count(F.lit(1)).alias("record_count"), F.sum("claim_count").alias("total_claims"),
            F.sum("total_drug_cost").cast(SPEND).alias("total_cost"),
        )
        run.add_part("load_sums", sums.withColumn("run_id", F.lit(run.run_id)), previous.get("load_sums", []))
        run.write("counting_loads", new if counting is None else counting.unionByName(new))
        run.publish()
    else:
        run.remove(used=set())
    return added


def withdraw(spark: SparkSession, warehouse: str, files: Column) -> None:
    """Stop counting all loads of the files for which ``files`` holds. Loading them again adds them again."""
    previous = published_parts(spark, warehouse)
    run = Run(spark, warehouse, "running_report")
    run.carry("load_sums", *previous["load_sums"])
    run.write("counting_loads", read_parts(spark, previous["counting_loads"]).filter(~files))
    run.publish()


def report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Records, claims and cost of each drug name and year, and the claims of its nearest earlier year."""
    tables = published_parts(spark, warehouse)
    counting = read_parts(spark, tables["counting_loads"])
    sums = read_parts(spark, tables["load_sums"]).join(counting, [*_LOAD, "run_id"], "left_semi")
    totals = sums.groupBy("drug_name", "reporting_year").agg(
        F.sum("record_count").cast("bigint").alias("record_count"), F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("total_cost").cast(SPEND).alias("total_cost"),
    )
    by_year = Window.partitionBy("drug_name").orderBy("reporting_year")
    return totals.withColumn("previous_year_claims", F.lag("total_claims").over(by_year))
