"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_arrivals(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer keeping the maintained result at ``path``.

    Used with ``complete`` output, where every batch carries the whole
    result. Each batch is written into its own folder (replaced if the batch
    is replayed after a failure) and then committed by appending its id to
    a commit log, so :func:`read_maintained` never sees a half-written result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batches/batch_id={batch_id}")
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{path}/commits")

    return write


def read_maintained(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed result written by :func:`overwrite_each_batch`."""
    newest = spark.read.parquet(f"{path}/commits").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{path}/batches/batch_id={newest}")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
