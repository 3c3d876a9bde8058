"""Delivered CSV files: parsing against Python's csv module, and the three jobs on them against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart import tasks
from starmart.functions.text import NULL_TOKENS, WHITESPACE_CHARS
from starmart.plans.export_files import StrictStore, load_export_files, load_strictly
from starmart.plans.flight_cleaning import clean_flights
from starmart.sources.delivered_csv import read_csv_deliveries, read_records, value_of
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS, read_export_files

DAY = dt.datetime(2024, 1, 1)
csv.field_size_limit(2**30)


def plain_records(content):
    """Header and numbered records by Python's csv module; empty values are None."""
    rows = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    return (rows or [[]])[0], {i: [v or None for v in r] for i, r in enumerate(rows[1:], 2)}


def written(names, rows, end="\n", quoting=csv.QUOTE_MINIMAL, mark=""):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end, quoting=quoting).writerows([names, *rows])
    return mark + out.getvalue()


def deliveries(spark, *files):
    rows = [(i, name, DAY + dt.timedelta(days=i), content) for i, (name, content) in enumerate(files, 1)]
    return spark.createDataFrame(rows, "delivery_id long, source_file string, received_at timestamp_ntz, content string")


def test_records_equal_the_csv_module(spark):
    draw = random.Random(4)
    files = ["", "\ufeff", "a,b", "a,b\n\n1,2\r\n\r\n,\n\n", 'a,b\n"x\r\ny","""q"""\n1,2,3\n1\n"","é ,"\n" ",\t']
    for _ in range(60):
        rows = [["".join(draw.choice('ab ,"\n\r\té') for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(1, 4))] for _ in range(9)]
        quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        files.append(written(["x", "y", "z"], rows, draw.choice(["\n", "\r\n"]), quoting, draw.choice(["", "\ufeff"])))
    files.append(written(["x"], [["long, " * 100_000 + '"' * 50_000]] * 2))
    found = {i: {} for i in range(1, len(files) + 1)}
    for r in read_records(deliveries(spark, *[("f", text) for text in files])).collect():
        found[r.delivery_id][r.line_no] = (r.names, r.fields, r.surplus)
    for i, text in enumerate(files, 1):
        names, records = plain_records(text)
        assert found[i] == {n: (names, fields, len(fields) > len(names)) for n, fields in records.items()}, text[:200]


def test_order_of_columns_line_ends_and_quotes_do_not_matter(spark):
    names, rows = ["status", "seat", "unknown"], [["ON_TIME", "1A", "x"], ["a\nb", 'q"', ""]]
    turned = [row[::-1] for row in rows]
    files = [written(names, rows), written(names[::-1], turned, "\r\n", csv.QUOTE_ALL, "\ufeff"), written(names, rows) + "\n\n"]
    read = read_records(deliveries(spark, *[("f", text) for text in files]))
    values = read.select("delivery_id", "line_no", *[value_of(c).alias(c) for c in (*names, "cabin_class")]).collect()
    for i in (1, 2, 3):
        assert sorted(tuple(r[1:]) for r in values if r.delivery_id == i) == [(2, "ON_TIME", "1A", "x", None), (3, "a\nb", 'q"', None, None)]


def raw_lines(spark, source_dir, latest=True):
    rows = {r.delivery_id: r for r in read_export_files(spark, source_dir).collect()}
    if latest:
        last = {r.source_file: r for r in sorted(rows.values(), key=lambda r: (r.received_at, r.delivery_id))}
        rows = {r.delivery_id: r for r in last.values()}
    lines, surplus = [], set()
    for r in rows.values():
        names, records = plain_records(r.content)
        for line, fields in records.items():
            if len(fields) > len(names):
                surplus.add((r.source_file, line))
            else:
                value = dict(zip(names, fields))
                lines.append((r.source_file, line, r.received_at, *[value.get(c) for c in FLIGHT_SOURCE_COLUMNS]))
    return lines, surplus


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_star_from_export_files(spark, folder, request, scratch):
    source_dir = request.getfixturevalue(folder)
    lines, surplus = raw_lines(spark, source_dir)
    texts = ", ".join(f"{c} string" for c in FLIGHT_SOURCE_COLUMNS)
    raw = spark.createDataFrame(lines, f"source_file string, line_no long, received_at timestamp_ntz, {texts}")
    loaded = tasks.load_flight_csv_exports(spark, source_dir)
    assert sorted(loaded.collect(), key=lambda r: r[:2]) == sorted(clean_flights(raw).collect(), key=lambda r: r[:2])
    warehouse = load_export_files(spark, read_export_files(spark, source_dir), scratch)
    assert warehouse.fact.count() == len(lines)
    assert {(r.source_file, r.line_no) for r in warehouse.table("set_aside").collect()} == surplus


def is_bad(names, fields):
    value = dict(zip(names, fields))
    prices = [value.get(c) for c in ("ticket_price", "ticket_price_usd_est")]
    present = [p for p in prices if p and p.strip(WHITESPACE_CHARS) and p not in NULL_TOKENS]
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return len(fields) > len(names) or any(not re.fullmatch(number, p.replace(",", ".")) for p in present)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_strict_load(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    expected, current = {}, {}
    for r in sorted(read_export_files(spark, source_dir).collect(), key=lambda r: (r.received_at, r.delivery_id)):
        names, records = plain_records(r.content)
        bad = sum(is_bad(names, fields) for fields in records.values())
        expected[r.delivery_id] = (r.source_file, "REFUSED" if bad else "LOADED", len(records), bad)
        if not bad:
            current[r.source_file] = r.delivery_id
    found = {r[0]: tuple(r[1:]) for r in tasks.strict_export_load(spark, source_dir).collect()}
    assert found == {i: (*values, i in current.values()) for i, values in expected.items()}


def test_corrections_replace_facts_and_reruns_change_nothing(spark, scratch):
    names = ["flight_number", "ticket_price"]
    files = [
        ("a", written(names, [["1", "5"], ["2", "7,5"]])),
        ("b", written(names, [["3", "1"]])),
        ("a", written(names, [["1", "free"], ["2", "7"]])),
        ("a", written(names, [["1", "6"]])),
        ("b", written(names, [])),
    ]
    table = deliveries(spark, *files)
    facts = lambda: sorted((r.source_file, r.flight_number, r.ticket_price) for r in store.facts().collect())
    files_in = lambda: sorted(os.path.join(path, f) for path, _, found in os.walk(scratch) for f in found)
    store = StrictStore(spark, scratch)
    assert facts() == []
    load_strictly(spark, table.where("delivery_id <= 3"), scratch)
    assert facts() == [("a", "1", 5.0), ("a", "2", 7.5), ("b", "3", 1.0)]
    load_strictly(spark, table, scratch)
    assert facts() == [("a", "1", 6.0)]
    before = files_in()
    load_strictly(spark, table, scratch)
    assert files_in() == before
    assert [r.current for r in store.log().orderBy("delivery_id").collect()] == [False, False, False, True, True]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_changes_between_deliveries(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    before, expected = {}, set()
    for r in sorted(read_export_files(spark, source_dir).collect(), key=lambda r: (r.received_at, r.delivery_id)):
        names, records = plain_records(r.content)
        surplus = {line for line, fields in records.items() if len(fields) > len(names)}
        new = {(line, n): v for line, fields in records.items() for n, v in zip(names, fields)}
        if r.source_file in before:
            old, aside = before[r.source_file]
            for line, name in new.keys() | old.keys():
                values = old.get((line, name)), new.get((line, name))
                if line not in surplus | aside and values[0] != values[1]:
                    expected.add((r.delivery_id, r.source_file, line, name, *values))
        before[r.source_file] = new, surplus
    rows = [tuple(r) for r in tasks.export_delivery_changes(spark, source_dir).collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected


def test_files_of_a_folder_are_deliveries(spark, scratch):
    with open(f"{scratch}/one.csv", "w", newline="") as out:
        out.write(written(["status"], [["a\nb"], ["c"]], "\r\n"))
    read = read_records(read_csv_deliveries(spark, scratch))
    assert [(r.line_no, r.fields) for r in read.orderBy("line_no").collect()] == [(2, ["a\nb"]), (3, ["c"])]
    assert read.where(F.col("source_file").endswith("one.csv") & F.col("received_at").isNotNull()).count() == 2
