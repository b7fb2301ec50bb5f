"""Parsing landed CSV lines into records, with rejects and a load audit.

The landing folder is held as lines: ``src_file, line_no, line``. A file is
its lines in ``line_no`` order; line 1 is the header. Parsing is done with
Java regular expressions inside Spark expressions, so it runs in the JVM
and in whole-stage code generation, with no Python per row:

* a final carriage return is dropped, and lines that are then empty are not
  records;
* a field starting with a double quote runs to a closing quote followed by
  a comma or the line end, with a doubled quote standing for one quote;
  any other field runs to the next comma;
* a record is good when it splits into exactly the expected number of
  fields with every quote closed; anything else is rejected;
* a field that is empty, ``NULL`` or ``null`` after unquoting becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.config import new_run_dir
from rxledger.sources.catalog import LANDING_COLUMNS, LANDING_TABLE_NAME

# Field grammar (Java regex, possessive quantifiers: linear time, no deep
# backtracking on long quoted names).
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'
_PLAIN = r'[^,"][^,]*+'
FIELD = f"(?:{_QUOTED}|{_PLAIN}|)"

# Text that stands for a missing value, compared after unquoting.
NULL_TOKENS = ("", "NULL", "null")

BYTE_ORDER_MARK = "\ufeff"


def record_pattern(n_fields: int) -> str:
    """Regex matching a whole line of exactly ``n_fields`` well-formed fields."""
    return rf"^{FIELD}(?:,{FIELD}){{{n_fields - 1}}}\z"


def without_final_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(F.startswith(field, F.lit('"')), inner).otherwise(field)


def _null_token(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


def load_landing(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """``(good records, rejected lines)`` of one set of landing lines."""
    return parse_records(lines, columns), rejected_lines(lines, len(columns))


def classify_lines(lines: DataFrame, n_fields: int = len(LANDING_COLUMNS)) -> DataFrame:
    """Add ``body`` (line without final CR), ``is_record`` and ``is_good``."""
    body = without_final_cr(F.col("line"))
    return lines.withColumn("body", body).withColumns(
        {
            "is_record": (F.col("line_no") > 1) & (F.col("body") != ""),
            "is_good": F.col("body").rlike(record_pattern(n_fields)),
        }
    )


def parse_records(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Good records as ``src_file, line_no`` plus one text column per field."""
    classified = classify_lines(lines, len(columns))
    good = classified.filter(F.col("is_record") & F.col("is_good"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("body")), F.lit(f",({FIELD})"), 1)
    split = good.select("src_file", "line_no", fields.alias("__f"))
    return split.select(
        "src_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[_null_token(_unquote(F.col("__f")[i])).alias(name) for i, name in enumerate(columns)],
    )


def rejected_lines(lines: DataFrame, n_fields: int = len(LANDING_COLUMNS)) -> DataFrame:
    """Record lines that are not good records, with their stored text."""
    classified = classify_lines(lines, n_fields)
    return classified.filter(F.col("is_record") & ~F.col("is_good")).select(
        "src_file", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


# Kinds of lines in a parsed load.
GOOD, REJECTED, NO_RECORD = "record", "rejected", "none"


def write_parsed(lines: DataFrame, path: str, extra: dict[str, Column] | None = None,
                 columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Parse lines in one pass over their text, and write good and rejected ones apart.

    The table at ``path`` has the fields of good records, ``line`` (the text of
    rejected ones) and ``extra`` columns, in one folder for each ``kind``. Headers
    and empty lines are kept without their text, so that every file is counted.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("body")), F.lit(f",({FIELD})"), 1)
    kind = F.when(~F.col("is_record"), NO_RECORD).when(F.col("is_good"), GOOD).otherwise(REJECTED)
    parsed = classify_lines(lines, len(columns)).withColumn("kind", kind).withColumn("__f", F.when(F.col("kind") == GOOD, fields))
    out = parsed.select(
        "src_file", F.col("line_no").cast("bigint").alias("line_no"),
        *[_null_token(_unquote(F.get("__f", F.lit(i)))).alias(name) for i, name in enumerate(columns)],
        F.when(F.col("kind") == REJECTED, F.col("line")).alias("line"),
        *[value.alias(name) for name, value in (extra or {}).items()], "kind",
    )
    out.write.partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(out.schema).parquet(path)  # also where no line was written


def parsed_audit(parsed: DataFrame, loaded_at: Column | None = None, table_name: str = LANDING_TABLE_NAME) -> DataFrame:
    """The load audit of a parsed table, without reading any text again."""
    return _audit(parsed.select("src_file", (F.col("kind") != NO_RECORD).alias("is_record"), (F.col("kind") == GOOD).alias("is_good")),
                  loaded_at, table_name)


def load_audit(lines: DataFrame, loaded_at: Column | None = None, table_name: str = LANDING_TABLE_NAME,
               n_fields: int = len(LANDING_COLUMNS)) -> DataFrame:
    """Per file: record lines parsed, good records loaded, errors and a status."""
    return _audit(classify_lines(lines, n_fields), loaded_at, table_name)


def _audit(classified: DataFrame, loaded_at: Column | None, table_name: str) -> DataFrame:
    per_file = classified.groupBy("src_file").agg(
        F.sum(F.col("is_record").cast("int")).cast("bigint").alias("row_parsed"),
        F.sum((F.col("is_record") & F.col("is_good")).cast("int")).cast("bigint").alias("row_count"),
    )
    errors = F.col("row_parsed") - F.col("row_count")
    status = (
        F.when(errors == 0, F.lit("LOADED"))
        .when((F.col("row_count") > 0) & (errors > 0), F.lit("PARTIAL"))
        .otherwise(F.lit("FAILED"))
    )
    return per_file.select(
        F.col("src_file").alias("file_name"),
        F.lit(table_name).alias("table_name"),
        status.alias("status"),
        "row_count",
        "row_parsed",
        errors.cast("bigint").alias("error_count"),
        (F.current_timestamp() if loaded_at is None else loaded_at).alias("loaded_at"),
    )


def header_check(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Per file: its header (BOM and final CR removed), whether it is exactly
    the expected field list, and its count of non-empty record lines."""
    expected = ",".join(columns)
    body = without_final_cr(F.col("line"))
    per_file = lines.groupBy("src_file").agg(
        F.max(F.when(F.col("line_no") == 1, F.regexp_replace(body, f"^{BYTE_ORDER_MARK}", ""))).alias("header"),
        F.sum(((F.col("line_no") > 1) & (body != "")).cast("int")).cast("bigint").alias("record_lines"),
    )
    return per_file.select(
        "src_file",
        "header",
        F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("expected"),
        F.coalesce(F.col("record_lines"), F.lit(0)).cast("bigint").alias("record_lines"),
    )


def _split(body: Column) -> Column:
    """The fields of a line as they stand there; joined again they give the line only if all its quotes close."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(f",({FIELD})"), 1)


def read_headers(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Per file: ``names`` in its header, those ``at_fault``, and ``refused``.

    Names are compared without regard to case and outer spaces. A file is refused
    without a header, and if a name is unknown, blank or repeated or a quote does
    not close.
    """
    known = F.array(*[F.lit(name.lower()) for name in columns])
    body = F.regexp_replace(without_final_cr(F.col("line")), f"^{BYTE_ORDER_MARK}", "")
    headers = lines.groupBy("src_file").agg(F.max(F.when(F.col("line_no") == 1, body)).alias("header"))
    fields = headers.withColumn("fields", _split(F.col("header"))).withColumn(
        "names", F.transform("fields", lambda field: F.lower(F.trim(_unquote(field))))
    )
    wrong = lambda name: ~F.array_contains(known, name) | (F.size(F.filter("names", lambda other: other == name)) > 1)
    closed = F.array_join("fields", ",") == F.col("header")
    at_fault = F.when(closed, F.array_distinct(F.filter("names", wrong))).otherwise(F.array("header"))
    return fields.withColumn("at_fault", at_fault).select(
        "src_file", "names", "at_fault", (F.col("header").isNull() | ~closed | (F.size("at_fault") > 0)).alias("refused")
    )


def parse_by_header(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Record lines of the files not refused, with each field where the file's header puts it.

    ``src_file``, ``line_no``, one column per field (NULL if the header lacks it),
    ``line`` (the text of bad records), and ``is_good``, false if the number of fields differs from the
    header's or a quote does not close.
    """
    of_file = headers.filter("not refused").select("src_file", "names")
    records = lines.filter("line_no > 1").withColumn("body", without_final_cr(F.col("line"))).filter("body <> ''")
    split = records.join(of_file, "src_file").withColumn("fields", _split(F.col("body")))
    good = (F.size("fields") == F.size("names")) & (F.array_join("fields", ",") == F.col("body"))

    def field(name: str) -> Column:
        place = F.array_position("names", name.lower()).cast("int")
        return F.when(F.col("is_good") & (place > 0), _null_token(_unquote(F.get("fields", place - 1)))).alias(name)

    return split.withColumn("is_good", good).select(
        "src_file", F.col("line_no").cast("bigint").alias("line_no"), *map(field, columns),
        F.when(~F.col("is_good"), F.col("line")).alias("line"), "is_good",
    )


def read_landing_files(spark, path: str) -> DataFrame:
    """Lines of the delimited files under ``path`` as ``src_file, line_no, line``.

    Files are read as splittable text (``\\n`` separates lines, so a final
    carriage return stays in the line for the parser to drop). One scan writes the
    lines to the shared folder, numbered within each split as it was read. Line
    counts per split, one row each, then give every split its offset within its
    file. They come from what was written, so they fit whatever splits Spark chose,
    and the text is neither read twice nor shuffled.
    """
    from pyspark.sql import Window

    raw = spark.read.option("lineSep", "\n").text(path)
    written = new_run_dir(spark, "landing_lines")
    raw.select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line"),
    ).write.parquet(written)
    numbered = spark.read.parquet(written)
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy("__path", "__block")
        .agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    )
    # One row per split of the files: small enough to broadcast whatever the text.
    return numbered.join(F.broadcast(blocks), ["__path", "__block"]).select(
        "src_file",
        (F.col("__before") + F.col("__row") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "line",
    )
