"""Approximate queries against exact brute-force answers, within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import tasks
from starmart.plans.flight_warehouse import flight_star
from starmart.plans.jobs import clean_jobs
from starmart.sources.tables import read_job_postings


def _rank_ok(values, estimate, q, tolerance):
    """True when some position of ``estimate`` in the sorted values is within tolerance * n of q * n."""
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return hi > 0 and estimate in values and (lo - tolerance * n <= target <= hi + tolerance * n)


def test_distinct_passengers_within_five_percent(spark, sf01):
    wh = flight_star(spark, sf01)
    fact = wh.fact.where(F.col("passenger_key").isNotNull() & F.col("departure_key").isNotNull())
    months = wh.dim("time").select(F.col("time_key").alias("departure_key"), "year", "month")
    exact = {
        (r.year, r.month): r.n
        for r in fact.join(months, "departure_key").groupBy("year", "month").agg(F.count_distinct("passenger_key").alias("n")).collect()
    }
    got = {(r.year, r.month): r.distinct_passengers for r in tasks.approx_distinct_passengers_by_month(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_delay_quantiles_within_one_percent_of_rank(spark, sf01):
    wh = flight_star(spark, sf01)
    names = wh.dim("airline").select("airline_key", "airline_name")
    rows = wh.fact.where(F.col("airline_key").isNotNull()).join(names, "airline_key").select("airline_name", "delay_min").collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.airline_name, []).append(r.delay_min)
    for r in tasks.approx_delay_quantiles_by_airline(spark, sf01).collect():
        values = sorted(by_name[r.airline_name])
        assert r.flights == len(values)
        assert _rank_ok(values, r.p50_delay, 0.5, 0.01)
        assert _rank_ok(values, r.p90_delay, 0.9, 0.01)


def test_heavy_routes_meet_the_support_bounds(spark, sf01):
    wh = flight_star(spark, sf01)
    flown = wh.fact.where(
        F.col("status").isNotNull() & (F.col("status") != "CANCELLED") & F.col("origin_key").isNotNull() & F.col("destination_key").isNotNull()
    )
    n = flown.count()
    codes = {r.airport_key: r.airport_code for r in wh.dim("airport").collect()}
    exact = {
        (codes[r.origin_key], codes[r.destination_key]): r.c
        for r in flown.groupBy("origin_key", "destination_key").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {(r.origin, r.destination): r.flights for r in tasks.approx_top_routes(spark, sf01).collect()}
    for route, c in exact.items():
        if c >= 0.02 * n:
            assert route in got
    for route, f in got.items():
        assert exact[route] >= 0.015 * n
        assert exact[route] - 0.005 * n <= f <= exact[route]


def test_median_age_within_half_a_percent_of_rank(spark, sf01):
    exact = tasks.median_passenger_age(spark, sf01).first()
    approx = tasks.approx_median_passenger_age(spark, sf01).first()
    assert approx.rows_with_age == exact.rows_with_age
    from starmart.plans.flight_cleaning import line_ages
    from starmart.sources.tables import read_flight_bookings

    ages = sorted(r[0] for r in line_ages(read_flight_bookings(spark, sf01)).where("passenger_age IS NOT NULL").collect())
    assert _rank_ok(ages, approx.approx_median_age, 0.5, 0.005)


def test_salary_quartiles_within_one_percent_of_rank(spark, sf01):
    clean = clean_jobs(read_job_postings(spark, sf01))
    by_industry = {}
    for r in clean.where("industry IS NOT NULL").select("industry", "salary").collect():
        by_industry.setdefault(r.industry, []).append(r.salary)
    for r in tasks.approx_salary_quantiles_by_industry(spark, sf01).collect():
        rows = by_industry[r.industry]
        salaries = sorted(v for v in rows if v is not None)
        assert r.jobs == len(rows)
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if salaries:
                assert _rank_ok(salaries, est, q, 0.01), (r.industry, q, est)
            else:
                assert est is None
