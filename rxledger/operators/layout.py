"""Table writes, clustered layout and all-or-nothing publication.

Parquet folders have no row-level updates, so a changed table is written as
a new snapshot. A job writes every table of a run into a fresh run folder,
then publishes the run by appending one row per table to the run log. A
reader takes the newest published run; a run that fails before publishing is
never seen, and the previous run stays readable and unchanged.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_rows(df: DataFrame, path: str, defaults: dict[str, Column] | None = None) -> None:
    """Append ``df`` to the table at ``path``; missing columns take ``defaults``."""
    if defaults:
        df = df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
    df.write.mode("append").parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_files: int | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file then holds a narrow, contiguous range of the keys, so Parquet
    min/max statistics let a filter on the keys skip almost every file and
    row group. A hash of the whole row is the last range key: files stay
    ordered on ``keys``, but one very large key value (a state and specialty
    holding a third of the rows) is spread over many files and write tasks
    instead of landing in one.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("__spread")
    ordering = [F.col(k).asc_nulls_last() for k in keys] + [F.col("__spread").asc()]
    with_spread = df.withColumn("__spread", spread)
    parts = (
        with_spread.repartitionByRange(num_files, *ordering) if num_files else with_spread.repartitionByRange(*ordering)
    )
    writer = parts.sortWithinPartitions(*ordering).drop("__spread").write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each DataFrame as a temporary view under its name, for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def clustered_file_count(rows: int, rows_per_file: int = 4_000_000, min_files: int = 128) -> int:
    """Files for a clustered write of about ``rows`` rows.

    Enough files that each stays near ``rows_per_file`` rows (a few hundred
    MB of Parquet), and at least ``min_files`` so that a slice filter has
    files to skip even on small tables.
    """
    return max(min_files, -(-rows // rows_per_file))


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


class Run:
    """One run of a job: tables are written into its folder, then published.

    A run starts from the newest published one. If another is published
    meanwhile, its own publication fails, since it would hide tables it has
    not seen.

    A table that only grows can be a list of parts, one for each run that added
    rows, so that no run writes or reads the earlier ones again.
    """

    def __init__(self, spark: SparkSession, warehouse: str, job: str):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.job = job
        self.run_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{self.warehouse}/runs/{self.run_id}"
        self.tables: dict[str, str] = {}
        self.parts: dict[str, list[str]] = {}
        self.published = False
        self.based_on = _newest_run(_run_log(spark, self.warehouse))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back."""
        df.write.parquet(self.path(name))
        self.tables[name] = self.path(name)
        return self.spark.read.parquet(self.path(name))

    def write_clustered(self, name: str, df: DataFrame, keys: Sequence[str], **kwargs) -> DataFrame:
        write_clustered(df, self.path(name), keys, **kwargs)
        self.tables[name] = self.path(name)
        return self.spark.read.parquet(self.path(name))

    def carry(self, name: str, *paths: str) -> None:
        """Publish an unchanged table, in one or several parts, as it is."""
        if len(paths) == 1:
            self.tables[name] = paths[0]
        else:
            self.parts[name] = list(paths)

    def add_part(self, name: str, df: DataFrame, earlier: Sequence[str], keys: Sequence[str] = (), **kwargs) -> DataFrame:
        """Write ``df`` as a further part of table ``name`` and return the whole table.

        ``earlier`` lists the parts so far. With ``keys`` the part is clustered on them.
        """
        path = self.path(name)
        if keys:
            write_clustered(df, path, keys, **kwargs)
        else:
            df.write.parquet(path)
        self.parts[name] = [*earlier, path]
        return read_parts(self.spark, self.parts[name])

    def publish(self) -> None:
        """Make every table of the run visible together (one log append)."""
        if _newest_run(_run_log(self.spark, self.warehouse)) != self.based_on:
            raise RuntimeError(f"another run was published in {self.warehouse} since this one started; run it again")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        paths = {name: [path] for name, path in self.tables.items()} | self.parts
        rows = [(self.run_id, self.job, name, path, now) for name in sorted(paths) for path in paths[name]]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.warehouse}/run_log"
        )
        self.based_on = self.run_id
        self.published = True

    def remove(self, used: set[str]) -> None:
        """Delete the files that this run wrote, apart from the tables at the paths in ``used``."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        gone = [name for name in names if self.path(name) not in used]
        for name in gone:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name)), True)
        if len(gone) == len(names):
            files.delete(folder, True)


def remove_old_runs(runs: Sequence[Run], keep: int = 2) -> list[Run]:
    """Delete what ``runs`` of this session wrote and no longer serves anyone; return the runs that stay.

    The ``keep`` runs published last stay readable, with every table and part
    that they carry over from earlier ones. All else goes, also the files of runs
    that stopped before they were published.
    """
    if keep < 1:
        raise ValueError("the newest published run must stay")
    kept = sorted((run for run in runs if run.published), key=lambda run: run.run_id)[-keep:]
    used = {path for run in kept for path in [*run.tables.values(), *(p for parts in run.parts.values() for p in parts)]}
    for run in runs:
        run.remove(used)
    return kept


def read_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One table of several parts, with the columns of the first."""
    return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths)


def _run_log(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The log of published runs, or None before the first one."""
    try:
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{warehouse.rstrip('/')}/run_log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _newest_run(log: DataFrame | None) -> str | None:
    """Id of the run published last."""
    return None if log is None else log.agg(F.max_by("run_id", F.struct("published_at", "run_id"))).first()[0]


def published_parts(spark: SparkSession, warehouse: str, job: str | None = None) -> dict[str, list[str]]:
    """Paths of all parts of each table of the run published last (of ``job`` if given); {} if none."""
    log = _run_log(spark, warehouse)
    if log is None:
        return {}
    if job is not None:
        log = log.filter(F.col("job") == job)
    parts: dict[str, list[str]] = {}
    # Run folders are named by their start, so the parts are in the order in which they were added.
    for row in log.filter(F.col("run_id") == F.lit(_newest_run(log))).orderBy("table_name", "path").collect():
        parts.setdefault(row["table_name"], []).append(row["path"])
    return parts


def published_tables(spark: SparkSession, warehouse: str, job: str | None = None) -> dict[str, str]:
    """Like :func:`published_parts`, for the tables that have a single part."""
    return {name: paths[0] for name, paths in published_parts(spark, warehouse, job).items() if len(paths) == 1}
