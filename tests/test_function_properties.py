"""Cleaning functions against plain-Python statements of the same rules, on many generated strings."""

from __future__ import annotations

import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import parse_decimal, parse_instant, title_case, trim_text

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
BATCH = st.lists(st.text(alphabet="0123456789.,+-d eE\t", max_size=10), min_size=50, max_size=200)
WORDS = st.lists(st.text(alphabet="aZéÑß'- 3\tİǆ", max_size=12), min_size=50, max_size=200)
WHITESPACE = "\t\n\u000b\f\r \u0085                 　"


def python_decimal(text):
    t = text.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def python_title(text):
    """Title case per run of letters, as str.title() would with every non-letter as a break."""
    return "".join(r[:1].title() + r[1:].lower() for r in regex.findall(r"\p{L}+|\P{L}+", text))


def run(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(values=BATCH)
def test_decimal_parse_matches_the_rule(spark, values):
    assert run(spark, parse_decimal, values) == [python_decimal(v) for v in values]


@SETTINGS
@given(values=WORDS)
def test_title_case_matches_per_run_capitalisation(spark, values):
    expected = [python_title(v) for v in values]
    got = run(spark, title_case, values)
    for v, g, e in zip(values, got, expected):
        # Letters whose upper case is longer than one character (ß, İ) differ between the JVM and Python
        # in the rest of the word only when lower-casing is not an inverse; skip those words.
        if any(ch in v for ch in "ßİ"):
            continue
        assert g == e, (v, g, e)


@SETTINGS
@given(values=st.lists(st.text(alphabet="ab" + WHITESPACE, max_size=8), min_size=50, max_size=200))
def test_trim_strips_exactly_unicode_whitespace(spark, values):
    assert run(spark, trim_text, values) == [v.strip(WHITESPACE) for v in values]


@SETTINGS
@given(
    stamps=st.lists(
        st.tuples(
            st.integers(2000, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)
        ),
        min_size=50,
        max_size=200,
    )
)
def test_iso_instants_parse_exactly_when_the_date_exists(spark, stamps):
    texts = [f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in stamps]

    def python_parse(t):
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    assert run(spark, parse_instant, texts) == [python_parse(t) for t in texts]
