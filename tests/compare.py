"""Multiset comparison of a Spark result with a DuckDB statement."""

import datetime
import decimal
import math

import duckdb

TABLES = ("partd_raw", "landing_csv", "load_history", "provider_history", "dq_results")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(columns, rows, skip=()):
    keep = [i for i, c in enumerate(columns) if c not in skip]
    return sorted((tuple(_norm(r[i]) for i in keep) for r in rows), key=repr)


def assert_same(df, con, sql, skip=()):
    res = con.execute(sql)
    ocols = [d[0] for d in res.description]
    expected = rows_of(ocols, res.fetchall(), skip)
    got = rows_of(df.columns, df.collect(), skip)
    assert df.columns == ocols
    assert len(got) == len(expected)
    assert got == expected
