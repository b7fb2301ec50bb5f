"""Landing-line parsing, rejects, audit and exactly-once incremental loads."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxledger.queries.ingest import committed_records, load_new_files
from rxledger.sources import landing
from rxledger.sources.catalog import LANDING_COLUMNS

HEADER = ",".join(LANDING_COLUMNS)


def _record(*first):
    fields = list(first) + ["x"] * (22 - len(first))
    return ",".join(fields)


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


def test_quoted_fields_and_null_tokens(spark):
    # Lines made up for the test, including deliberately malformed ones.
    lines = _lines(spark, {"a.csv": [
        HEADER,
        _record('"a,b"', '"say ""hi"""', "", '""', "NULL", "null", '"NULL"', "Null", " NULL"),
        "",
        _record("1") + "\r",
    ]})
    rows = landing.parse_records(lines).orderBy("line_no").collect()
    assert len(rows) == 2
    first = rows[0]
    assert first["Prscrbr_NPI"] == "a,b"
    assert first["Prscrbr_Last_Org_Name"] == 'say "hi"'
    assert [first[c] for c in LANDING_COLUMNS[2:7]] == [None, None, None, None, None]
    assert first["Prscrbr_Type_Src"] == "Null" and first["Brnd_Name"] == " NULL"
    assert rows[1]["GE65_Tot_Benes"] == "x"


def test_rejects_and_audit_account_for_every_record_line(spark):
    # Files made up for the test; some records are corrupted on purpose.
    good = _record("1")
    lines = _lines(spark, {
        "p.csv": [HEADER] + [good] * 6 + [good + ",extra", ",".join(["x"] * 21)],
        "f.csv": [HEADER, '"unclosed,' + good, 'a"b"c,' + good],
        "l.csv": ["\ufeff" + HEADER, good, ""],
    })
    rejected = landing.rejected_lines(lines).collect()
    assert sorted((r.src_file, r.line_no) for r in rejected) == [("f.csv", 2), ("f.csv", 3), ("p.csv", 8), ("p.csv", 9)]
    audit = {r.file_name: r for r in landing.load_audit(lines).collect()}
    assert (audit["p.csv"].row_parsed, audit["p.csv"].row_count, audit["p.csv"].error_count,
            audit["p.csv"].status) == (8, 6, 2, "PARTIAL")
    assert audit["f.csv"].status == "FAILED" and audit["l.csv"].status == "LOADED"
    headers = {r.src_file: (r.expected, r.record_lines) for r in landing.header_check(lines).collect()}
    assert headers == {"p.csv": (True, 8), "f.csv": (True, 2), "l.csv": (True, 1)}


def test_incremental_load_is_exactly_once(spark):
    # Load history and files made up for the test.
    root = tempfile.mkdtemp(prefix="rxledger-test-")
    history = f"{root}/load_history"
    spark.createDataFrame(
        [("old.csv", "RAW_PARTD_PRESCRIBERS", "LOADED", 1, 1, 0, None)],
        "file_name string, table_name string, status string, row_count bigint, row_parsed bigint, "
        "error_count bigint, first_error string",
    ).withColumn("loaded_at", F.current_timestamp()).write.parquet(history)
    lines = _lines(spark, {"old.csv": [HEADER, _record("1")], "new.csv": [HEADER, _record("2"), _record("3")]})
    first = load_new_files(spark, lines, history, f"{root}/landing")
    assert sorted(r.Prscrbr_NPI for r in first.collect()) == ["2", "3"]
    again = load_new_files(spark, lines, history, f"{root}/landing")
    assert again.count() == 0
    assert committed_records(spark, f"{root}/landing").count() == 2


def test_reading_files_reproduces_lines_and_numbers(spark, small_dir):
    from rxledger.sources.catalog import read_table

    lines = read_table(spark, small_dir, "landing_csv")
    folder = tempfile.mkdtemp(prefix="rxledger-test-")
    for (name,) in lines.select("src_file").distinct().collect():
        rows = lines.filter(F.col("src_file") == name).orderBy("line_no").collect()
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(r.line + "\n" for r in rows))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_landing_files(spark, folder)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_line_is_lost_when_splits_change_during_the_read(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text("".join(f"{i},{'x' * 90}\n" for i in range(40_000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        lines = landing.read_landing_files(spark, str(folder))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
        wrong = lines.filter(F.split("line", ",")[0].cast("bigint") != F.col("line_no") - 1).count()
        assert (lines.count(), lines.select("line_no").distinct().count(), wrong) == (40_000, 40_000, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\tXé')), max_size=6)


def _csv_field(value, quote):
    if value is None:
        return ""
    if quote or value == "" or value[:1] == '"' or "," in value or value in ("NULL", "null"):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(st.lists(_TEXT | st.none(), min_size=22, max_size=22), st.booleans()),
                     min_size=1, max_size=6))
def test_parsing_is_an_exact_round_trip(spark, rows):
    lines = [HEADER] + [",".join(_csv_field(v, q) for v in fields) for fields, q in rows]
    parsed = landing.parse_records(_lines(spark, {"r.csv": lines})).orderBy("line_no").collect()
    assert len(parsed) == len(rows)

    def expected(v):
        return None if v in (None, "", "NULL", "null") else v

    for got, (fields, _) in zip(parsed, rows):
        assert [got[c] for c in LANDING_COLUMNS] == [expected(v) for v in fields]


def test_a_header_only_file_is_recorded_as_loaded(spark):
    # Files made up for the test.
    root = tempfile.mkdtemp(prefix="rxledger-test-")
    history = f"{root}/load_history"
    landing.load_audit(_lines(spark, {"seed.csv": [HEADER, _record("9")]})).write.parquet(history)
    lines = _lines(spark, {"empty.csv": [HEADER], "one.csv": [HEADER, _record("1")]})
    load_new_files(spark, lines, history, f"{root}/landing")
    recorded = {r.file_name: r.status for r in spark.read.parquet(history).collect()}
    assert recorded == {"seed.csv": "LOADED", "empty.csv": "LOADED", "one.csv": "LOADED"}
    assert load_new_files(spark, lines, history, f"{root}/landing").count() == 0


def test_appended_history_rows_keep_the_history_columns(spark):
    import glob

    # Load history and files made up for the test.
    root = tempfile.mkdtemp(prefix="rxledger-test-")
    history = f"{root}/load_history"
    spark.createDataFrame(
        [("old.csv", "RAW_PARTD_PRESCRIBERS", "FAILED", 0, 1, 1, "Unexpected end of record")],
        "file_name string, table_name string, status string, row_count bigint, row_parsed bigint, "
        "error_count bigint, first_error string",
    ).withColumn("loaded_at", F.current_timestamp()).write.parquet(history)
    load_new_files(spark, _lines(spark, {"old.csv": [HEADER, _record("1")]}), history, f"{root}/landing")
    schemas = {tuple((f.name, f.dataType.simpleString()) for f in spark.read.parquet(p).schema.fields)
               for p in glob.glob(f"{history}/*.parquet")}
    assert len(schemas) == 1
    rows = {(r.file_name, r.status) for r in spark.read.parquet(history).collect()}
    assert rows == {("old.csv", "FAILED"), ("old.csv", "LOADED")}
