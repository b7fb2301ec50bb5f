"""Session settings and the shared working folder.

Jobs write tables and cut lineage in the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder (tests and laptops); a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over the claims warehouse relies on: adaptive execution for
# runtime join selection, partition coalescing and skewed-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Enable the adaptive-execution settings the jobs are planned around."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def scaled_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes`` (compressed Parquet).

    Scans split at ``partition_bytes``; shuffles start with enough partitions
    for about that much data each (staged text expands, so twice the input
    size is assumed) and adaptive execution coalesces them at run time. Every
    task then holds a bounded slice that fits executor memory, whatever the
    table size.
    """
    shuffle_partitions = max(200, -(-2 * input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local session, a new private folder is created and
    registered as the checkpoint directory. On a cluster it must be set.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="rxledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/rxledger/{job}/{uuid.uuid4().hex}"
