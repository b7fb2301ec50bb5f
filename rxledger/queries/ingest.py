"""Ingest jobs over the landing folder and the load history."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.operators.layout import Run, append_rows
from rxledger.sources import landing
from rxledger.sources.landing import BYTE_ORDER_MARK
from rxledger.sources.catalog import LANDING_COLUMNS, landed_records, read_table
from rxledger.sources.load_history import history_rows, loaded_files, recent_loads, reconcile_with_history

_FIELD_SQL = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_BODY = "regexp_replace(line, '\\r$', '')"

_PARSED_SQL = f"""
SELECT src_file, CAST(line_no AS BIGINT) AS line_no, body,
       regexp_full_match(body, '{_FIELD_SQL}(,{_FIELD_SQL}){{21}}') AS is_good,
       line_no > 1 AND body <> '' AS is_record, line
FROM (SELECT *, {_BODY} AS body FROM landing_csv)
"""


def _field_sql(i: int) -> str:
    f = f"regexp_extract_all(',' || body, ',({_FIELD_SQL})', 1)[{i + 1}]"
    unq = f"CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"
    return f"CASE WHEN ({unq}) IN ('', 'NULL', 'null') THEN NULL ELSE ({unq}) END"


INGEST_CSV_SQL = (
    "SELECT src_file, line_no, "
    + ", ".join(f"{_field_sql(i)} AS {c}" for i, c in enumerate(LANDING_COLUMNS))
    + f" FROM ({_PARSED_SQL}) WHERE is_record AND is_good"
)
INGEST_REJECTS_SQL = f"SELECT src_file, line_no, line FROM ({_PARSED_SQL}) WHERE is_record AND NOT is_good"
LOAD_AUDIT_SQL = f"""
SELECT src_file AS file_name, 'RAW_PARTD_PRESCRIBERS' AS table_name,
  CASE WHEN row_parsed - row_count = 0 THEN 'LOADED' WHEN row_count > 0 THEN 'PARTIAL' ELSE 'FAILED' END AS status,
  row_count, row_parsed, row_parsed - row_count AS error_count, NULL::TIMESTAMP AS loaded_at
FROM (SELECT src_file, CAST(sum(CASE WHEN is_record THEN 1 ELSE 0 END) AS BIGINT) AS row_parsed,
             CAST(sum(CASE WHEN is_record AND is_good THEN 1 ELSE 0 END) AS BIGINT) AS row_count
      FROM ({_PARSED_SQL}) GROUP BY src_file)
"""
INGEST_INCREMENTAL_SQL = (
    "SELECT * FROM (" + INGEST_CSV_SQL + ") r WHERE r.src_file NOT IN (SELECT file_name FROM load_history "
    "WHERE table_name = 'RAW_PARTD_PRESCRIBERS' AND status IN ('LOADED', 'PARTIAL'))"
)
LANDING_HEADER_CHECK_SQL = f"""
SELECT src_file, max(CASE WHEN line_no = 1 THEN regexp_replace(body, '^{BYTE_ORDER_MARK}', '') END) AS header,
  coalesce(max(CASE WHEN line_no = 1 THEN regexp_replace(body, '^{BYTE_ORDER_MARK}', '') END) = '{",".join(LANDING_COLUMNS)}', false) AS expected,
  CAST(sum(CASE WHEN line_no > 1 AND body <> '' THEN 1 ELSE 0 END) AS BIGINT) AS record_lines
FROM (SELECT *, {_BODY} AS body FROM landing_csv) GROUP BY src_file
"""
LOAD_HISTORY_RECENT_SQL = """
SELECT file_name, status, row_count, row_parsed, error_count, loaded_at FROM load_history
WHERE table_name = 'RAW_PARTD_PRESCRIBERS'
  AND loaded_at BETWEEN (SELECT max(loaded_at) FROM load_history) - INTERVAL 2 HOUR
                    AND (SELECT max(loaded_at) FROM load_history)
"""
LOAD_HISTORY_RECONCILE_SQL = """
WITH p AS (SELECT src_file, CAST(count(*) AS BIGINT) AS rows_present,
                  CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_lines FROM partd_raw GROUP BY src_file),
h AS (SELECT file_name, row_count, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, row_count DESC) AS rn
      FROM load_history WHERE table_name = 'RAW_PARTD_PRESCRIBERS' AND status IN ('LOADED', 'PARTIAL'))
SELECT p.src_file AS file_name, rows_present, distinct_lines, h.row_count AS rows_reported
FROM p LEFT JOIN h ON h.file_name = p.src_file AND h.rn = 1
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_csv")


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every waiting file; append good records to a landing table and
    quarantine the rest. Returns the good records."""
    lines = _lines(spark, tables_dir)
    run = Run(spark, new_run_dir(spark, "ingest_csv"), "ingest_csv")
    out = run.write("raw_partd_prescribers", landing.parse_records(lines))
    run.write("rejected_lines", landing.rejected_lines(lines))
    run.publish()
    return out


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the record lines that fail to parse."""
    run = Run(spark, new_run_dir(spark, "ingest_rejects"), "ingest_rejects")
    out = run.write("rejected_lines", landing.rejected_lines(_lines(spark, tables_dir)))
    run.publish()
    return out


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file audit of the load just made, appended to a load history."""
    rows = landing.load_audit(_lines(spark, tables_dir))
    path = f"{new_run_dir(spark, 'load_audit')}/load_history"
    append_rows(rows, path)
    return spark.read.parquet(path)


def ingest_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load only files the load history does not show as loaded.

    ``state_dir`` keeps the history and the landing table from run to run, so
    a second run on the same files loads nothing. A new state starts from the
    ``load_history`` table. Rejected lines are quarantined, and one audit row
    per loaded file is appended to the history.
    """
    state = (state_dir or new_run_dir(spark, "ingest_incremental")).rstrip("/")
    history_path = f"{state}/load_history"
    try:
        spark.read.parquet(history_path)
    except AnalysisException:
        read_table(spark, tables_dir, "load_history").write.parquet(history_path)
    return load_new_files(spark, _lines(spark, tables_dir), history_path, f"{state}/landing")


def load_new_files(spark: SparkSession, lines: DataFrame, history_path: str, landing_root: str) -> DataFrame:
    """Parse the files of ``lines`` absent from the history at ``history_path``
    into the landing table under ``landing_root``; record them. Returns the
    records loaded by this call.

    Each call parses the text once, into a folder of its own load id that holds
    good and rejected lines apart, then appends a commit row per file, then the history rows. Readers
    (:func:`committed_records`) see only the newest committed load of each
    file, so a call stopped at any point and rerun loads every file exactly
    once.
    """
    load_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    history = spark.read.parquet(history_path)
    pending = lines.join(loaded_files(history), "src_file", "left_anti")
    parsed = landing.write_parsed(pending, f"{landing_root}/parsed/load_id={load_id}")
    audit = landing.parsed_audit(parsed).checkpoint(eager=True)
    audit.select(F.lit(load_id).alias("load_id"), F.col("file_name").alias("src_file")).write.mode(
        "append"
    ).parquet(f"{landing_root}/_load_commits")
    append_rows(history_rows(audit, history), history_path)
    return parsed.filter(F.col("kind") == landing.GOOD).select("src_file", "line_no", *LANDING_COLUMNS)


def committed_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """Good records from the newest committed load of each file."""
    return _committed(spark, landing_root, landing.GOOD).select("src_file", "line_no", *LANDING_COLUMNS)


def committed_rejects(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rejected lines from the newest committed load of each file."""
    return _committed(spark, landing_root, landing.REJECTED).select("src_file", "line_no", "line")


def _committed(spark: SparkSession, landing_root: str, kind: str) -> DataFrame:
    commits = spark.read.parquet(f"{landing_root}/_load_commits")
    newest = commits.groupBy("src_file").agg(F.max("load_id").alias("load_id"))
    rows = spark.read.parquet(f"{landing_root}/parsed").filter(F.col("kind") == kind)
    return rows.join(newest, ["src_file", "load_id"], "left_semi")


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per waiting file: its header and whether it binds fields correctly."""
    return landing.header_check(_lines(spark, tables_dir))


def load_history_recent(spark: SparkSession, tables_dir: str, until: _dt.datetime | None = None) -> DataFrame:
    """Load attempts of the landing table in the two hours up to ``until``, by default the latest one."""
    return recent_loads(read_table(spark, tables_dir, "load_history"), until)


def load_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows present per landed file against the count its last load reported."""
    return reconcile_with_history(landed_records(spark, tables_dir), read_table(spark, tables_dir, "load_history"))


def ingest_by_header(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Load files whose columns come in any order or are partly missing, by the names in their headers.

    Returns the good records. Bad ones are kept with their text, and files whose
    header is at fault are refused whole and listed with the names in question.
    """
    lines = _lines(spark, tables_dir) if lines is None else lines
    run = Run(spark, new_run_dir(spark, "ingest_by_header"), "ingest_by_header")
    headers = run.write("headers", landing.read_headers(lines))
    run.write("refused_files", headers.filter("refused").select("src_file", "at_fault"))
    parsed = run.write("parsed_lines", landing.parse_by_header(lines, headers))
    run.publish()
    return parsed.filter("is_good").drop("line", "is_good")
