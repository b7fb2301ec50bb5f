"""New files taken all the way to the fact, in one run that is published as a whole."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxledger.operators.layout import Run, published_parts, read_parts
from rxledger.plans import model, providers, staging
from rxledger.queries import builds, ingest
from rxledger.sources.catalog import landed_records, read_table

KEYS = ["npi", "state", "specialty", "claim_count", "beneficiary_count", "total_drug_cost", "total_day_supply", "reporting_year"]


def _counted(df, *columns):
    return collections.Counter(map(tuple, df.select(*columns).collect()))


def test_update_equals_its_steps_and_runs_once(spark, small_dir, tmp_path, monkeypatch):
    warehouse = str(tmp_path)
    publish = Run.publish
    monkeypatch.setattr(Run, "publish", lambda run: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        builds.warehouse_update(spark, small_dir, warehouse=warehouse)
    monkeypatch.setattr(Run, "publish", publish)
    assert published_parts(spark, warehouse) == {}

    fact = builds.warehouse_update(spark, small_dir, warehouse=warehouse)
    loaded = ingest.ingest_incremental(spark, small_dir).withColumn("data_year", F.lit(2024)).withColumn("loaded_at", F.current_timestamp())
    landed = landed_records(spark, small_dir).unionByName(loaded.withColumnRenamed("line_no", "src_line"), allowMissingColumns=True)
    versions = providers.apply(read_table(spark, small_dir, "provider_history"), staging.stage_providers_for_year(landed, 2024), dt.date(2026, 5, 1))
    claims = staging.stage_claims(landed)
    drugs = model.dim_drug(claims)
    expected = model.build_fact(claims, drugs, versions.filter("is_current"))
    tables = published_parts(spark, warehouse)
    named = lambda fact, drugs: fact.join(drugs.select("drug_key", "drug_name", "generic_name"), "drug_key")
    got = named(fact, read_parts(spark, tables["dim_drug"]))
    assert _counted(got, *KEYS, "drug_name", "generic_name") == _counted(named(expected, drugs), *KEYS, "drug_name", "generic_name")

    rows = lambda name: read_parts(spark, published_parts(spark, warehouse)[name]).count()
    assert rows("raw_partd_prescribers") == landed.count()
    assert rows("dq_results") == read_table(spark, small_dir, "dq_results").count() + 3
    files = loaded.select("src_file").distinct().count()
    history = rows("load_history")
    assert history >= read_table(spark, small_dir, "load_history").count() + files > files
    assert spark.sql("SELECT count(*) FROM v_top_10_prescribers_by_state").first()[0] > 0

    again = builds.warehouse_update(spark, small_dir, warehouse=warehouse)
    assert again.count() == sum(_counted(got, *KEYS).values())
    assert rows("load_history") == history and rows("raw_partd_prescribers") == landed.count()
    assert rows("dq_results") == read_table(spark, small_dir, "dq_results").count() + 6
