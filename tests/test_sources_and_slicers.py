"""The all-text CSV reader, catalog registration of a load, and single-slice fact selection."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.operators.aggregates import preview
from starmart.plans import flight_dashboard as D
from starmart.plans.flight_warehouse import TABLE_SCHEMAS, flight_star, load_flight_warehouse
from starmart.sources.tables import CUSTOMER_SOURCE_COLUMNS, read_csv_text, read_flight_bookings


def test_csv_is_read_as_text_with_quotes_and_padding_kept(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    # A made-up customer file: quoted commas, doubled quotes, padding, empty cells and a decimal comma.
    with open(path, "w", encoding="utf-8") as f:
        f.write("id_cliente,nombre,genero,gasto_q,ciudad,fecha_registro,categoria\n")
        f.write('001,"  López, Ana ",F,"1.234,56",,25/09/2019,Hogar\n')
        f.write('002,"O""Neil",masculino,12.5,"  Ciudad Jade",,\n')
    rows = {r.id_cliente: r for r in read_csv_text(spark, path, CUSTOMER_SOURCE_COLUMNS).collect()}
    assert rows["001"].nombre == "  López, Ana "
    assert rows["001"].gasto_q == "1.234,56"
    assert rows["001"].ciudad is None
    assert rows["002"].nombre == 'O"Neil'
    assert rows["002"].ciudad == "  Ciudad Jade"


def test_catalog_shows_the_latest_load(spark, sf001, scratch):
    load_flight_warehouse(spark, sf001)
    assert {t.name for t in spark.catalog.listTables("flight_warehouse")} == set(TABLE_SCHEMAS)
    raw = read_flight_bookings(spark, sf001)
    assert spark.table("flight_warehouse.fact_flights").count() == raw.select("source_file", "line_no").distinct().count()
    raw.limit(50).write.parquet(os.path.join(scratch, "flight_bookings.parquet"))
    load_flight_warehouse(spark, scratch)
    part = spark.read.parquet(os.path.join(scratch, "flight_bookings.parquet"))
    assert spark.table("flight_warehouse.fact_flights").count() == part.select("source_file", "line_no").distinct().count()


def test_single_slice_selection_matches_the_saved_slice_path(spark, sf001):
    wh = flight_star(spark, sf001)
    slices = spark.createDataFrame(
        [(1, ["Aero Quetzal", "  Aero Quetzal"], None, 3, 8, 2024), (2, None, ["ZGU"], None, None, None), (3, [], None, None, None, None)],
        "slice_id bigint, airline_names array<string>, destination_codes array<string>, month_from int, month_to int, slice_year int",
    )
    members = D.sliced_fact_members(wh, slices)
    one = D.select_facts(wh, airline_names=["Aero Quetzal", "  Aero Quetzal"], month_from=3, month_to=8, year=2024)
    two = D.select_facts(wh, destination_codes=["ZGU"])
    three = D.select_facts(wh, airline_names=[])
    for sid, df in ((1, one), (2, two), (3, three)):
        want = sorted(r.fact_key for r in df.select("fact_key").collect())
        got = sorted(r.fact_key for r in members.where(F.col("slice_id") == sid).collect())
        assert got == want
    assert three.count() == 0


def test_preview_is_the_first_rows_by_key(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1, 7, 2)], "k int")
    assert [r.k for r in preview(df, "k", 3).collect()] == [1, 2, 3]
