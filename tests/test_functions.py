"""Golden cases for the cleaning functions, including the edge cases where Spark's obvious built-in differs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    CUSTOMER_DATE_FORMATS,
    null_if_missing,
    parse_date,
    parse_decimal,
    parse_instant,
    parse_whole_number,
    round_half_even,
    rtrim_text,
    strip_hidden,
    title_case,
    trim_text,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("o'neil ana-maría 3m", "O'Neil Ana-María 3M"),
        ("RÍO DULCE AVIATION", "Río Dulce Aviation"),
        ("halcón 3 air", "Halcón 3 Air"),
        ("x\ty", "X\tY"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case_restarts_after_any_non_letter(spark, text, expected):
    assert one(spark, title_case, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("  zgu\t", "zgu"),
        (" QBG　", "QBG"),
        ("plain", "plain"),
    ],
)
def test_trim_removes_unicode_whitespace(spark, text, expected):
    assert one(spark, trim_text, text) == expected


def test_rtrim_keeps_leading_space(spark):
    assert one(spark, rtrim_text, "  Aero \t") == "  Aero"


@pytest.mark.parametrize("text", ["", "   ", "\t ", "NA", "N/A", "null", "NaN", "None", "nan", "-"])
def test_missing_values_become_null(spark, text):
    assert one(spark, null_if_missing, text) is None


@pytest.mark.parametrize("text", ["na", " NA", "0", "x"])
def test_other_values_are_kept(spark, text):
    assert one(spark, null_if_missing, text) == text


def test_strip_hidden_removes_control_and_format_characters(spark):
    assert one(spark, strip_hidden, "Fin​ance\u0007") == "Finance"


@pytest.mark.parametrize(
    "text,expected",
    [("12,50", 12.5), ("1.5", 1.5), ("-3", -3.0), (".5", 0.5), ("1.234,56", None), ("1d", None), ("gratis", None), ("12.5.0", None)],
)
def test_parse_decimal_accepts_only_plain_decimals(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


def test_strict_decimal_parse_fails_the_job_on_junk(spark):
    with pytest.raises(Exception, match="not a decimal number"):
        one(spark, lambda c: parse_decimal(c, strict=True), "gratis")


@pytest.mark.parametrize("text,expected", [("2021", 2021), ("2021.0", 2021), ("2021.5", None), ("x", None)])
def test_whole_numbers(spark, text, expected):
    assert one(spark, parse_whole_number, text) == expected


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (0.135, 0.14), (2.675, 2.68), (1.015, 1.01)])
def test_round_half_even_on_the_binary_value(spark, value, expected):
    assert one(spark, lambda c: round_half_even(c, 2), value, "v double") == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-05 14:30:00", dt.datetime(2024, 3, 5, 14, 30)),
        ("2024-03-05T14:30:00", dt.datetime(2024, 3, 5, 14, 30)),
        ("2024/03/05 14:30", dt.datetime(2024, 3, 5, 14, 30)),
        ("03-05-2024 02:30 PM", dt.datetime(2024, 3, 5, 14, 30)),
        ("12-05-2024 12:10 AM", dt.datetime(2024, 12, 5, 0, 10)),
        ("03/04/2024 11:00", dt.datetime(2024, 3, 4, 11, 0)),
        ("25/04/2024 11:00", dt.datetime(2024, 4, 25, 11, 0)),
        ("2024-02-30 10:00:00", None),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
        ("2024-03-05 24:00:00", None),
        ("2024-03-05 10:00:60", None),
        ("13-05-2024 02:30 PM", None),
        ("05-03-2024 00:30 AM", None),
        ("ayer 3am", None),
        ("2024-03-05 14:30:00 ", None),
    ],
)
def test_instants_in_the_accepted_layouts(spark, text, expected):
    assert one(spark, parse_instant, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("25/09/2019", dt.date(2019, 9, 25)),
        ("03/04/2019", dt.date(2019, 4, 3)),
        ("09/25/2019", dt.date(2019, 9, 25)),
        ("2019-09-25", dt.date(2019, 9, 25)),
        ("25-09-2019", dt.date(2019, 9, 25)),
        ("25.09.19", dt.date(2019, 9, 25)),
        ("31/02/2019", None),
        ("junk", None),
    ],
)
def test_customer_dates_day_first_then_month_first(spark, text, expected):
    assert one(spark, lambda c: parse_date(c, CUSTOMER_DATE_FORMATS), text) == expected


def test_instants_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump to 03:00); the wall-clock value stays.
        assert one(spark, parse_instant, "2024-03-10 02:30:00") == dt.datetime(2024, 3, 10, 2, 30)
        assert one(spark, parse_instant, "03-10-2024 02:30 AM") == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_junk_with_letters_or_line_breaks_becomes_null(spark):
    # Made-up junk: a letter d where a digit belongs, and numbers followed by a line break.
    from starmart.functions.datetimes import parse_date, parse_instant
    from starmart.functions.numbers import parse_decimal, parse_integer, parse_whole_number

    rows = spark.createDataFrame([("d024-03-05 14:30:00", "2d/09/2019", "12.5\n", "7\n")], "a string, b string, c string, d string")
    found = rows.select(
        parse_instant("a"), parse_date("b"), parse_decimal("c"), parse_integer("d"), parse_whole_number("d")
    ).first()
    assert list(found) == [None] * 5
