"""Type 2 provider dimension: the worked example and its laws.

Providers and their attributes are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.operators import scd
from rxledger.plans import providers

SEED = dt.date(2026, 1, 1)
APPLY = dt.date(2026, 2, 1)
STAGED = "npi bigint, last_name string, first_name string, city string, state string, specialty string"


def _staged(spark, rows):
    return spark.createDataFrame([(n, name, None, "C", state, spec) for n, name, spec, state in rows], STAGED)


SEED_ROWS = [(1, "A", "Dentist", "NY"), (2, "B", "Dentist", "NY"), (3, "C", "Dentist", "NY"), (4, "D", "Dentist", "NY"),
             (5, "E", None, "NY"), (6, "F", "Dentist", "NY"), (7, "G", "Dentist", "NY")]
NEXT_ROWS = [(1, "A", "Dentist", "NY"), (2, "B", "Cardiology", "NY"), (3, "C2", "Dentist", "TX"),
             (4, "D2", "Dentist", "NY"), (5, "E", "Dentist", "NY"), (6, "F", None, "TX"), (8, "H", "Dentist", "NV")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_seed_then_apply(spark):
    dim = providers.seed(_staged(spark, SEED_ROWS), SEED)
    assert sorted(r.provider_key for r in dim.collect()) == list(range(1, 8))
    out = providers.apply(dim, _staged(spark, NEXT_ROWS), APPLY)
    rows = {(r.npi, r.is_current): r for r in out.collect()}
    assert out.count() == 11 and out.filter("is_current").count() == 8
    for npi in (2, 3, 6):
        old = rows[(npi, False)]
        assert old.expiry_date == dt.date(2026, 1, 31) and old.provider_key == npi
        assert rows[(npi, True)].provider_key > 7 and rows[(npi, True)].effective_date == APPLY
    assert rows[(3, True)].provider_name == "C2"
    assert rows[(4, True)].provider_name == "D" and rows[(5, True)].specialty is None
    assert rows[(7, True)].expiry_date == scd.OPEN_END
    assert rows[(8, True)].provider_key == 11
    again = providers.apply(out, _staged(spark, NEXT_ROWS), APPLY)
    assert _rows(again) == _rows(out)


def test_null_safe_versions_a_change_from_null(spark):
    dim = providers.seed(_staged(spark, SEED_ROWS), SEED)
    out = providers.apply(dim, _staged(spark, NEXT_ROWS), APPLY, null_safe=True)
    assert out.count() == 12


def test_apply_on_the_seed_date_inverts_the_interval(spark):
    dim = providers.seed(_staged(spark, SEED_ROWS), SEED)
    out = providers.apply(dim, _staged(spark, NEXT_ROWS), SEED)
    expired = [r for r in out.collect() if not r.is_current]
    assert expired and all(r.expiry_date == dt.date(2025, 12, 31) for r in expired)


def test_integrity_issues(spark):
    d = dt.date
    rows = [(1, 1, True, d(2020, 1, 1), d(9999, 12, 31)), (2, 1, True, d(2021, 1, 1), d(9999, 12, 31)),
            (3, 2, False, d(2020, 1, 1), d(2020, 12, 31)), (4, 3, True, d(2020, 5, 1), d(2020, 4, 30)),
            (5, 3, False, d(2019, 1, 1), d(2019, 12, 31)), (6, 4, False, d(2019, 1, 1), d(2019, 12, 31)),
            (7, 4, True, d(2020, 1, 1), d(9999, 12, 31))]
    dim = spark.createDataFrame(rows, "provider_key bigint, npi bigint, is_current boolean, effective_date date, "
                                      "expiry_date date")
    got = sorted(tuple(r) for r in scd.integrity_issues(dim, "npi").collect())
    assert got == [(1, "multiple_current", 2), (1, "overlap", 2), (2, "no_current", 1), (3, "inverted_interval", 1)]


sources = st.lists(
    st.tuples(st.integers(1, 12), st.sampled_from(["Dentist", "Cardiology", None]), st.sampled_from(["NY", "TX"])),
    min_size=1, max_size=15, unique_by=lambda t: t[0],
)


@settings(max_examples=8, deadline=None)
@given(first=sources, second=sources)
def test_apply_laws_for_sources_with_unique_ids(spark, first, second):
    seed_rows = [(n, f"P{n}", spec, state) for n, spec, state in first]
    next_rows = [(n, f"P{n}", spec, state) for n, spec, state in second]
    dim = providers.seed(_staged(spark, seed_rows), SEED)
    out = providers.apply(dim, _staged(spark, next_rows), APPLY)
    rows = out.collect()
    keys = [r.provider_key for r in rows]
    assert len(keys) == len(set(keys))
    before = {r.provider_key: r.npi for r in dim.collect()}
    assert all(before.get(r.provider_key, r.npi) == r.npi for r in rows)
    current = [r.npi for r in rows if r.is_current]
    assert len(current) == len(set(current))
    assert _rows(providers.apply(out, _staged(spark, next_rows), APPLY)) == _rows(out)
