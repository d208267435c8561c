"""Value cases of every cleansing rule, read mode and typing check."""

from __future__ import annotations

import pytest

from changeflow.functions import cleansing as R
from changeflow.functions import typing as TY
from changeflow.functions.sql import expr


def one(spark, sql_expr: str, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(sql_expr, "out")).first()["out"]


@pytest.mark.parametrize("raw, micros", [
    ("2016-11-08T11:05:27.0000000", 1478603127000000),
    ("2022-03-05T09:01:01.100000", 1646470861000000),
    ("9999-12-31 23:59:59.000000", 253402300799000000),
    ("2023-03-26T02:30:00.0", 1679797800000000),
    ("9999-99-99T99:99:99.9999999", None),
    ("", None),
    ("2026-02-30T25:61:00.0000000", None),
])
def test_iso_timestamp(spark, raw, micros):
    assert one(spark, R.iso_timestamp_micros("v"), raw) == micros


def test_iso_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        assert one(spark, R.iso_timestamp_micros("v"), "2023-03-26T02:30:00.0") == 1679797800000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("raw, valid", [
    ("2016-11-08T11:05:27.0000000", True), ("9999-99-99T99:99:99.9999999", True), ("", True),
    ("2026-02-30T25:61:00.0000000", False), ("garbage", False)])
def test_iso_timestamp_validity(spark, raw, valid):
    assert one(spark, R.iso_timestamp_valid("v"), raw) is valid


@pytest.mark.parametrize("raw, out", [("undefined", ""), ("KG", "KG"), ("xundefinedy", "xy"),
                                      ("UNDEFINED", "UNDEFINED")])
def test_unit_cleanup(spark, raw, out):
    assert one(spark, R.unit_cleanup("v"), raw) == out


@pytest.mark.parametrize("raw, text, micros, valid", [
    ("20230703171513", "20230703171513", 1688404513000000, True),
    ("0", "", None, True),
    ("00000000000000", "00000000000000", None, True),
    ("20231303171513", "20231303171513", None, False),
    ("", "", None, True),
])
def test_packed_timestamp(spark, raw, text, micros, valid):
    assert one(spark, R.packed_timestamp_text("v"), raw) == text
    assert one(spark, R.packed_timestamp_micros("v"), raw) == micros
    assert one(spark, R.packed_timestamp_valid("v"), raw) is valid


@pytest.mark.parametrize("raw, out", [("9999-99-99", ""), ("9999-12-31", "9999-12-31"), ("2024-01-02", "2024-01-02")])
def test_date_sentinel(spark, raw, out):
    assert one(spark, R.date_sentinel("v"), raw) == out


@pytest.mark.parametrize("raw, out", [("12:34:56.0000000", "12:34:56"), ("24:00:00", "24:00:00"), ("1:2", "1:2")])
def test_time_truncate(spark, raw, out):
    assert one(spark, R.time_truncate("v"), raw) == out


@pytest.mark.parametrize("raw, out", [("000123", "123"), ("00A10", "A10"), ("0000", ""), (" 012", " 012"),
                                      ("1200", "1200")])
def test_alpha_conversion(spark, raw, out):
    assert one(spark, R.strip_leading_zeros("v"), raw) == out


@pytest.mark.parametrize("raw, out", [("000010", "10"), ("000000", "0"), ("12", "12"), ("A01", "A01")])
def test_nulls_mode_reads_digit_strings(spark, raw, out):
    assert one(spark, R.numc_read("v"), raw) == out


def test_first_rule_wins(spark):
    rule = R.rule_of("'MEINS'", "'UNIT'", "TRUE", "TRUE")
    assert one(spark, rule, "x") == R.UNIT_CLEANUP
    alpha = R.rule_of("'ZOTHER'", "'CHAR'", "TRUE", "TRUE")
    assert one(spark, alpha, "x") == R.ALPHA_CONVERSION
    off = R.rule_of("'/SCWM/DO_TU_NUM'", "'CHAR'", "FALSE", "FALSE")
    assert one(spark, off, "x") == R.NO_RULE


@pytest.mark.parametrize("op, change", [("D", "DELETE"), ("d", "UPSERT"), ("U", "UPSERT"), ("I", "UPSERT"),
                                        ("", "UPSERT"), (None, "UPSERT")])
def test_change_type(spark, op, change):
    assert one(spark, R.change_type("v"), op) == change


@pytest.mark.parametrize("text, fits", [("1234567.89", True), ("-1.5", True), ("12345678901234.5", False),
                                        ("1.2345", False), ("1.2300", True), ("n/a", False), ("0001.10", True)])
def test_decimal_fits_15_2(spark, text, fits):
    assert one(spark, TY.decimal_fits("v", "15", "2"), text) is fits


def test_decimal_is_exact(spark):
    value = one(spark, TY.typed("v", "decimal(15,2)"), "1234567.89")
    assert str(value) == "1234567.89"


@pytest.mark.parametrize("text, valid", [("2024-02-29", True), ("2023-02-29", False), ("2023", False),
                                         ("", True), ("9999-99-99", True), ("9999-12-31", True)])
def test_date_validity(spark, text, valid):
    assert one(spark, TY.date_valid("v"), text) is valid


@pytest.mark.parametrize("text, fits", [("42", True), ("-7", True), ("9223372036854775808", False),
                                        ("1.0", False), ("n/a", False)])
def test_integer_fits(spark, text, fits):
    assert one(spark, TY.integer_fits("v"), text) is fits


@pytest.mark.parametrize(("text", "short"), [("123.45", True), ("-99", True), ("123", True), ("1234", False), ("0001", False), ("1.234", False), ("1.230", False)])
def test_short_decimals_fit_whatever_their_digits(spark, text, short):
    assert one(spark, TY.short_decimal("v", "5", "2"), text) is short
    assert not short or one(spark, TY.decimal_fits("v", "5", "2"), text)
