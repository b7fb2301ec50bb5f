"""From new source files to a renewed warehouse, in one published run.

Tables that only grow (landed records, load history, quality log) get one part
more. Everything else is built anew from the enlarged landing table. Nothing is
visible until the run is published, so a run that fails at any step changes
nothing, and files count as loaded only once their claims are in the fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.layout import Run, clustered_file_count, published_parts, read_parts
from rxledger.plans import model, providers, staging
from rxledger.plans.jobs import CLUSTER_KEYS, register_reports, standard_checks
from rxledger.sources import landing
from rxledger.sources.load_history import history_rows, loaded_files

LANDED, HISTORY, DIMENSION, DRUGS, QUALITY = "raw_partd_prescribers", "load_history", "dim_provider", "dim_drug", "dq_results"


def update(spark: SparkSession, lines: DataFrame, warehouse: str, year: int, as_of: _dt.date,
           start: dict[str, str] | None = None, fact_files: int | None = None) -> DataFrame:
    """Load the files in ``lines`` that are not in the load history yet, and return the new fact.

    ``year`` is the data year of the files and ``as_of`` the first day of the
    provider versions they bring. ``start`` gives the paths of the landed records,
    load history, provider dimension and quality log for a warehouse without a
    published run.
    """
    previous = published_parts(spark, warehouse) or {name: [path] for name, path in (start or {}).items()}
    run = Run(spark, warehouse, "update")
    history = read_parts(spark, previous[HISTORY])
    now = F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")

    load = {"src_line": F.col("line_no").cast("bigint"), "data_year": F.lit(year), "loaded_at": now}
    waiting = lines.join(loaded_files(history), "src_file", "left_anti")
    parsed = landing.write_parsed(waiting, run.path("parsed_lines"), load)
    run.tables["parsed_lines"] = run.path("parsed_lines")
    audit = history_rows(landing.parsed_audit(parsed, now), history)
    run.add_part(HISTORY, audit, previous[HISTORY])
    new_records = [f"{run.path('parsed_lines')}/kind={landing.GOOD}"] if parsed.filter(F.col("kind") == landing.GOOD).count() else []
    run.carry(LANDED, *previous[LANDED], *new_records)
    landed = read_parts(spark, [*previous[LANDED], *new_records])

    staged = run.write("stg_prescribers", staging.stage_providers(landed))
    claims = run.write("stg_drug_claims", staging.stage_claims(landed))
    source = staging.stage_providers_for_year(landed, year)
    versions = run.write(DIMENSION, providers.apply(read_parts(spark, previous[DIMENSION]), source, as_of))
    drugs = run.write(DRUGS, model.extend_dim_drug(read_parts(spark, previous[DRUGS]), claims) if DRUGS in previous
                      else model.dim_drug(claims))
    current = versions.filter("is_current")
    fact = run.write_clustered("fct_claims", model.build_fact(claims, drugs, current), CLUSTER_KEYS,
                               num_files=fact_files or clustered_file_count(claims.count()))
    checks = standard_checks(landed, staged, claims, fact).coalesce(1)
    log = run.add_part(QUALITY, checks, previous[QUALITY])
    run.publish()
    register_reports(fact, drugs, current, log)
    return fact
