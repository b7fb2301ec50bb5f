"""Streaming jobs over landed records, landing lines and the quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.numeric import DECIMAL_TEXT
from rxledger.operators import quality
from rxledger.operators.periods import period_change
from rxledger.plans import model, staging
from rxledger.sources import landing
from rxledger.streaming.common import overwrite_each_batch, read_arrivals, read_maintained, run_available

def load_day_counters(records: DataFrame) -> DataFrame:
    """Running load-quality counters per UTC load day.

    ``negative_cost_rows`` counts costs that, trimmed of spaces, are a plain
    or exponent-notation number below 0. The UTC date comes from the epoch,
    independent of the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("loaded_at")) / F.lit(86_400_000_000)).cast("int"))
    cost = F.trim(F.col("Tot_Drug_Cst"))
    negative = cost.rlike(DECIMAL_TEXT) & (cost.try_cast("double") < 0)
    return records.groupBy(day.alias("load_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
        F.sum(F.col("Prscrbr_NPI").isNull().cast("int")).cast("bigint").alias("null_npi_rows"),
        F.sum(negative.cast("int")).cast("bigint").alias("negative_cost_rows"),
    )


def dq_stream_checks(spark: SparkSession, arrivals: str, schema, output: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Maintain per-day load counters over landed records arriving in ``arrivals``."""
    counters = load_day_counters(read_arrivals(spark, arrivals, schema, files_per_batch))
    query = (
        counters.writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_maintained(spark, output)


def scorecard_stream(spark: SparkSession, arrivals: str, schema, output: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Maintain the quality scorecard while log rows arrive in ``arrivals``.

    The scorecard's choice is a ``min`` over an ordered struct, which Spark
    keeps as streaming state; an older row arriving late can never replace a
    newer one.
    """
    card = quality.scorecard(read_arrivals(spark, arrivals, schema, files_per_batch))
    query = (
        card.writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_maintained(spark, output)


def fact_stream_append(spark: SparkSession, arrivals: str, schema, drugs: DataFrame, providers: DataFrame,
                       output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append fact rows as landed records arrive, joined to fixed dimensions.

    ``drugs`` and ``providers`` are static tables built beforehand; each
    micro-batch is staged exactly as the batch staging does (a non-integer
    id fails the query) and joined stream-to-static. The file sink's commit
    log makes the appends exactly-once across restarts.
    """
    claims = staging.stage_claims(read_arrivals(spark, arrivals, schema, files_per_batch))
    fact = model.build_fact(claims, drugs, providers)
    query = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(output)


def yoy_stream(spark: SparkSession, arrivals: str, schema, drugs: DataFrame, providers: DataFrame,
               output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain year-over-year drug volume while landed records arrive.

    Claims are summed per (drug name, year) as streaming state. A claim
    counts once per provider row of its id, so the static side is the count
    of provider rows per id rather than the rows themselves. Each batch
    rewrites the report from the whole state, so a late row for an old year
    updates that year and the comparison of the next year present.
    """
    claims = staging.stage_claims(read_arrivals(spark, arrivals, schema, files_per_batch))
    multiplicity = providers.groupBy("npi").agg(F.count(F.lit(1)).alias("__k"))
    named = claims.join(drugs.select("drug_name", "generic_name"), ["drug_name", "generic_name"])
    weighted = named.join(multiplicity, "npi").select(
        "drug_name", "reporting_year", (F.col("claim_count") * F.col("__k")).alias("claims")
    )
    yearly = weighted.groupBy("drug_name", "reporting_year").agg(F.sum("claims").cast("bigint").alias("total_claims"))

    keep = overwrite_each_batch(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        report = period_change(batch, ["drug_name"], "reporting_year", "total_claims",
                               "previous_year_claims", "yoy_pct_change")
        keep(report, batch_id)

    query = (
        yearly.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_maintained(spark, output)


def ingest_stream(spark: SparkSession, arrivals: str, schema, output_root: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Parse landing files as they arrive; good records and rejected lines go
    to two tables.

    Arriving files hold landing lines (``src_file, line_no, line``); a line
    parses on its own, so batches may split a source file anywhere. Each
    table is a Parquet file sink with its own checkpoint, and the sink's
    metadata log makes its appends exactly-once: readers of the table see
    only committed batches, and a restart neither skips nor repeats a file.
    """
    outputs = {
        "raw_partd_prescribers": landing.parse_records,
        "rejected_lines": landing.rejected_lines,
    }
    for name, parse in outputs.items():
        lines = read_arrivals(spark, arrivals, schema, files_per_batch)
        query = (
            parse(lines).writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{output_root}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)
    return spark.read.parquet(f"{output_root}/raw_partd_prescribers")
