"""Physical plans of the reports: no Python evaluation, pruned fact scans, partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starmart import tasks
from starmart.plans.flight_dashboard import dashboard_extract
from starmart.plans.flight_warehouse import flight_star

REPORTS = [
    "flights_by_status",
    "top_destinations",
    "flights_by_gender",
    "revenue_by_airline",
    "top_routes_per_airline",
    "flights_by_month",
    "delay_by_month",
    "flights_by_class",
    "gender_share",
    "delay_by_year_airline",
    "avg_price_by_month",
    "avg_duration_by_month",
    "airline_monthly_scorecard",
    "route_revenue_by_month",
    "cancellation_rate_by_route",
    "delay_by_departure_hour",
    "passenger_travel_summary",
    "sliced_kpis",
    "dash_top_destinations",
    "dash_revenue_by_airline",
    "sliced_fact_members",
    "approx_distinct_passengers_by_month",
    "approx_delay_quantiles_by_airline",
    "check_fact_foreign_keys",
    "batch_load_quality",
    "timestamp_parse_failures",
    "clean_customers",
    "jobs_ai_by_region_year",
]
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_stays_in_the_jvm_and_prunes_columns(spark, sf001, name):
    text = plan_text(getattr(tasks, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in text, node
    # No report uses the flight number or bag counts, so a pruned fact scan never reads them.
    for line in text.splitlines():
        if line.startswith("ReadSchema:"):
            assert "flight_number" not in line and "bags_checked" not in line, line


def test_fact_is_aggregated_before_it_is_shuffled(spark, sf001):
    text = plan_text(tasks.flights_by_status(spark, sf001))
    assert text.index("Exchange") < text.rindex("HashAggregate")
    assert "ReadSchema: struct<status:string>" in text


MONTH_REPORTS = [
    "flights_by_month",
    "delay_by_month",
    "avg_price_by_month",
    "avg_duration_by_month",
    "delay_by_year_airline",
    "airline_monthly_scorecard",
    "route_revenue_by_month",
    "delay_by_departure_hour",
    "approx_distinct_passengers_by_month",
    "booking_lead_time_by_month",
    "sliced_fact_members",
    "passenger_travel_summary",
]


@pytest.mark.parametrize("name", MONTH_REPORTS)
def test_no_report_shuffles_facts_by_their_departure(spark, sf001, name):
    text = plan_text(getattr(tasks, name)(spark, sf001))
    assert not re.search(r"hashpartitioning\([^)]*departure_key", text)


def test_dashboard_extract_shuffles_no_passengers(spark, sf001):
    text = plan_text(dashboard_extract(flight_star(spark, sf001)))
    assert "passenger_key" not in text
