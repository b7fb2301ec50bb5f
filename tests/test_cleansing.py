"""Cleansing, parsing, rounding and masking on small hand-made rows.

Every name and value here is made up for the tests.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxledger.functions.masking import REDACTION_TEXT, apply_masks
from rxledger.functions.numeric import exact_round_ratio, safe_number
from rxledger.functions.text import clean_text, display_name, generic_flag, strict_key


def test_measures_parse_or_default_to_zero(spark):
    df = spark.createDataFrame([("*",), ("1,234",), (None,), (" 12 ",), ("12.5",), ("-0.5",), ("1e3",),
                                ("NaN",), ("12d",), ("$12.00",), ("12\t",), ("9999999999999",), ("1e40",)], "s string")
    got = [r[0] for r in df.select(safe_number("s", "bigint")).collect()]
    assert got == [0, 0, 0, 12, 13, -1, 1000, 0, 0, 0, 0, 9999999999999, 0]


def test_cost_rounds_half_away_from_zero_to_cents(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), (" 4254.97",), ("1.2e3",), ("1e17",)], "s string")
    got = [r[0] for r in df.select(safe_number("s", "decimal(18,2)").cast("string")).collect()]
    assert got == ["1.01", "-1.01", "4254.97", "1200.00", "0.00"]


def test_clean_text_trims_spaces_only_and_uppercases_fully(spark):
    df = spark.createDataFrame([("  a b ",), ("   ",), ("\tx",), ("straße",), (None,)], "s string")
    got = [tuple(r) for r in df.select(clean_text("s"), clean_text("s", upper=True)).collect()]
    assert got == [("a b", "A B"), (None, None), ("\tx", "\tX"), ("straße", "STRASSE"), (None, None)]


def test_strict_key_accepts_padded_integers(spark):
    df = spark.createDataFrame([(" 007 ",), ("3000000000",), (None,)], "s string")
    assert [r[0] for r in df.select(strict_key("s")).collect()] == [7, 3000000000, None]


@pytest.mark.parametrize("bad", ["x", "  ", "\t12", "1.5"])
def test_strict_key_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(PySparkException):
        df.select(strict_key("s")).collect()


def test_display_name_and_generic_flag(spark):
    df = spark.createDataFrame([("Ames", "Ada", "A", "A"), ("Cole Clinic", None, "A", None), (None, None, None, None)],
                               "l string, f string, b string, g string")
    got = [tuple(r) for r in df.select(display_name("l", "f"), generic_flag("b", "g")).collect()]
    assert got == [("Ames, Ada", "Y"), ("Cole Clinic", "N"), ("", "N")]


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame([(131, 211), (20, 90), (0, 0), (1, 8), (-1, 8), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(exact_round_ratio("n", "d", 4)).collect()]
    assert got == [0.6209, 0.2222, None, 0.125, -0.125, None]
    pct = spark.createDataFrame([(15 - 10, 10), (76 - 151, 151)], "n bigint, d bigint")
    assert [r[0] for r in pct.select(exact_round_ratio("n", "d", 2, scale=100)).collect()] == [50.0, -49.67]


@pytest.mark.parametrize("role,clear", [("ACCOUNTADMIN", True), ("DATA_ENGINEER", True), ("analyst_restricted", False),
                                        ("data_engineer", False), ("SOMEONE", False), (None, False)])
def test_mask_by_role(spark, role, clear):
    df = spark.createDataFrame([(1, "Ames, Ada"), (2, None)], "npi bigint, provider_name string")
    got = [r[0] for r in apply_masks(df, {"provider_name": ("ACCOUNTADMIN", "DATA_ENGINEER")}, role)
           .orderBy("npi").select("provider_name").collect()]
    assert got == (["Ames, Ada", None] if clear else [REDACTION_TEXT, REDACTION_TEXT])


def test_filters_above_a_mask_see_only_the_redaction(spark):
    df = spark.createDataFrame([(1, "Ames, Ada")], "npi bigint, provider_name string")
    masked = apply_masks(df, {"provider_name": ("ACCOUNTADMIN",)}, "analyst_restricted")
    assert masked.filter(F.col("provider_name") == "Ames, Ada").count() == 0


def test_display_name_can_propagate_nulls(spark):
    df = spark.createDataFrame([("Ames", "Ada"), ("Cole Clinic", None)], "l string, f string")
    assert [r[0] for r in df.select(display_name("l", "f", propagate_nulls=True)).collect()] == ["Ames, Ada", None]


def test_require_update_where_and_nullify(spark):
    from rxledger.operators.cleanse import nullify, require, update_where

    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "NULL")], "k bigint, v string")
    assert require(df, ["k"]).count() == 2
    updated = update_where(df, F.col("k") == 1, {"v": "z"}).orderBy("v").collect()
    assert [r.v for r in updated] == ["NULL", "b", "z"]
    assert [r.v for r in nullify(df, ["v"], ["NULL", ""]).orderBy("k").collect()] == ["b", "a", None]


def test_scaled_conf_grows_with_the_input():
    from rxledger.config import scaled_conf

    small, large = scaled_conf(10 * 2**20), scaled_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 800 * 1024
