"""The star does not depend on partition counts or on whether dimensions are broadcast."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart import tasks
from starmart.plans import flight_dashboard as D
from starmart.plans import flight_quality as Q
from starmart.plans import flight_reports as R
from starmart.plans.flight_warehouse import WAREHOUSE_TABLES, FlightWarehouse, load_star
from starmart.sources.tables import read_dashboard_slices, read_flight_bookings
from starmart.sources.workspace import store_folder


def _tables(spark, folder):
    wh = FlightWarehouse(spark, folder)
    return {t: wh.table(t) for t in WAREHOUSE_TABLES}


def test_same_star_with_other_partitions_and_without_broadcast(spark, sf001, scratch):
    raw = read_flight_bookings(spark, sf001)
    base = os.path.join(scratch, "base")
    load_star(spark, raw, base)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("starmart.broadcast.maxRows", "0")
    spark.conf.set("starmart.skew.hotRows", "20")
    other = os.path.join(scratch, "other")
    try:
        load_star(spark, raw, other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("starmart.broadcast.maxRows")
        spark.conf.unset("starmart.skew.hotRows")
    a, b = _tables(spark, base), _tables(spark, other)
    for t in WAREHOUSE_TABLES:
        assert a[t].count() == b[t].count(), t
        assert a[t].exceptAll(b[t]).count() == 0 and b[t].exceptAll(a[t]).count() == 0, t


def test_rerun_returns_the_committed_load_unchanged(spark, sf001, scratch):
    raw = read_flight_bookings(spark, sf001)
    folder = os.path.join(scratch, "wh")
    first = load_star(spark, raw, folder).collect()
    location = FlightWarehouse(spark, folder).location
    second = load_star(spark, raw, folder).collect()
    assert sorted(first) == sorted(second)
    assert FlightWarehouse(spark, folder).location == location


def test_parse_failures_counted_during_the_load_match_the_reports(spark, sf001):
    from pyspark.sql import functions as F

    from starmart import tasks
    from starmart.plans.flight_warehouse import flight_star

    during = {r.column_name: (r.present, r.failed) for r in flight_star(spark, sf001).parse_failures().collect()}
    numeric = tasks.numeric_parse_failures(spark, sf001).where(F.col("table_name") == "flight_bookings")
    for r in numeric.collect():
        assert during[r.column_name] == (r.present, r.failed), r.column_name
    instants = tasks.timestamp_parse_failures(spark, sf001).groupBy("column_name").agg(
        F.sum("present").alias("present"), F.sum("failed").alias("failed")
    )
    for r in instants.collect():
        assert during[r.column_name] == (r.present, r.failed), r.column_name


def test_absurd_numbers_and_long_codes_do_not_stop_a_load(spark, sf001, scratch):
    """Made-up bookings: a 20-digit price, a 14-digit age and a code longer than its column."""
    raw = read_flight_bookings(spark, sf001).withColumns({
        "ticket_price_usd_est": F.when(F.col("line_no") == 2, "12345678901234567890").otherwise(F.col("ticket_price_usd_est")),
        "passenger_age": F.when(F.col("line_no") == 3, "20240305143000").otherwise(F.col("passenger_age")),
        "airline_code": F.when(F.col("line_no") == 4, "LONG-AIRLINE-CODE").otherwise(F.col("airline_code")),
    })
    load_star(spark, raw, scratch)
    wh = FlightWarehouse(spark, scratch)
    assert wh.dim("airline").where("airline_code = 'LONG-AIRLINE-CODE'").count() == 1
    slices = read_dashboard_slices(spark, sf001)
    for report in (R.revenue_by_airline, R.top_routes_per_airline, R.avg_price_by_month, R.airline_monthly_scorecard):
        assert report(wh).collect()
    assert D.sliced_kpis(wh, slices).collect()
    report = Q.check_column_lengths(wh.clean(), raw)
    verdict = Q.record_length_verdict(report, f"{scratch}/lengths").first()
    assert verdict.verdict == "REJECTED" and any(r.startswith("airline_code=") for r in verdict.reasons)


def test_values_of_the_length_check(spark, sf001, scratch):
    rows = {r.column_name: r for r in tasks.check_column_lengths(spark, sf001).collect()}
    clean = tasks.clean_flights(spark, sf001).collect()
    assert len(rows) == 15
    for name, columns in {"airport_code": ("origin_airport", "destination_airport"), "seat": ("seat",), "passenger_id": ("passenger_id",)}.items():
        values = [r[c] for r in clean for c in columns if r[c] is not None]
        assert (rows[name].checked, rows[name].too_long) == (len(values), sum(len(v) > rows[name].max_length for v in values))


def test_one_store_for_a_table_that_grows(spark):
    folder = store_folder(spark, "kind", "s3://bucket/raw/flight_bookings/")
    assert folder == store_folder(spark, "kind", "s3://bucket/raw/flight_bookings")
    assert folder != store_folder(spark, "kind", "s3://bucket/other/flight_bookings")
