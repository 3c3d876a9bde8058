"""Flight cleaning, star and reports against their DuckDB restatement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from starmart import tasks
from starmart.plans import flight_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("clean_flights", tasks.clean_flights, S.CLEAN_FLIGHTS_SQL),
    ("dim_airport", tasks.dim_airport, S.DIM_AIRPORT_SQL),
    ("dim_airline", tasks.dim_airline, S.DIM_AIRLINE_SQL),
    ("dim_passenger", tasks.dim_passenger, S.DIM_PASSENGER_SQL),
    ("dim_channel", tasks.dim_channel, S.DIM_CHANNEL_SQL),
    ("dim_cabin", tasks.dim_cabin, S.DIM_CABIN_SQL),
    ("dim_time", tasks.dim_time, S.DIM_TIME_SQL),
    ("fact_flights", tasks.fact_flights, S.FACT_FLIGHTS_SQL),
    ("table_row_counts", tasks.table_row_counts, S.TABLE_ROW_COUNTS_SQL),
    ("flights_by_status", tasks.flights_by_status, S.FLIGHTS_BY_STATUS_SQL),
    ("top_destinations", tasks.top_destinations, S.TOP_DESTINATIONS_SQL),
    ("flights_by_gender", tasks.flights_by_gender, S.FLIGHTS_BY_GENDER_SQL),
    ("gender_share", tasks.gender_share, S.GENDER_SHARE_SQL),
    ("flights_by_class", tasks.flights_by_class, S.FLIGHTS_BY_CLASS_SQL),
    ("revenue_by_airline", tasks.revenue_by_airline, S.REVENUE_BY_AIRLINE_SQL),
    ("top_routes_per_airline", tasks.top_routes_per_airline, S.TOP_ROUTES_PER_AIRLINE_SQL),
    ("flights_by_month", tasks.flights_by_month, S.FLIGHTS_BY_MONTH_SQL),
    ("delay_by_month", tasks.delay_by_month, S.DELAY_BY_MONTH_SQL),
    ("avg_price_by_month", tasks.avg_price_by_month, S.AVG_PRICE_BY_MONTH_SQL),
    ("avg_duration_by_month", tasks.avg_duration_by_month, S.AVG_DURATION_BY_MONTH_SQL),
    ("delay_by_year_airline", tasks.delay_by_year_airline, S.DELAY_BY_YEAR_AIRLINE_SQL),
    ("airline_monthly_scorecard", tasks.airline_monthly_scorecard, S.AIRLINE_MONTHLY_SCORECARD_SQL),
    ("route_revenue_by_month", tasks.route_revenue_by_month, S.ROUTE_REVENUE_BY_MONTH_SQL),
    ("cancellation_rate_by_route", tasks.cancellation_rate_by_route, S.CANCELLATION_RATE_BY_ROUTE_SQL),
    ("delay_by_departure_hour", tasks.delay_by_departure_hour, S.DELAY_BY_DEPARTURE_HOUR_SQL),
    ("passenger_travel_summary", tasks.passenger_travel_summary, S.PASSENGER_TRAVEL_SUMMARY_SQL),
    ("check_fact_foreign_keys", tasks.check_fact_foreign_keys, S.CHECK_FACT_FOREIGN_KEYS_SQL),
    ("passenger_conflicts", tasks.passenger_conflicts, S.PASSENGER_CONFLICTS_SQL),
    ("airline_name_conflicts", tasks.airline_name_conflicts, S.AIRLINE_NAME_CONFLICTS_SQL),
    ("reconcile_flight_load", tasks.reconcile_flight_load, S.RECONCILE_FLIGHT_LOAD_SQL),
    ("median_passenger_age", tasks.median_passenger_age, S.MEDIAN_PASSENGER_AGE_SQL),
    ("flight_null_profile", tasks.flight_null_profile, S.FLIGHT_NULL_PROFILE_SQL),
    ("batch_load_quality", tasks.batch_load_quality, S.BATCH_LOAD_QUALITY_SQL),
    ("dashboard_extract", tasks.dashboard_extract, S.DASHBOARD_EXTRACT_SQL),
    ("sliced_kpis", tasks.sliced_kpis, S.SLICED_KPIS_SQL),
    ("dash_top_destinations", tasks.dash_top_destinations, S.DASH_TOP_DESTINATIONS_SQL),
    ("dash_revenue_by_airline", tasks.dash_revenue_by_airline, S.DASH_REVENUE_BY_AIRLINE_SQL),
    ("sliced_fact_members", tasks.sliced_fact_members, S.SLICED_FACT_MEMBERS_SQL),
    ("passenger_history", tasks.passenger_history, S.PASSENGER_HISTORY_SQL),
    ("repair_flight_dates", tasks.repair_flight_dates, S.REPAIR_FLIGHT_DATES_SQL),
    ("booking_lead_time_by_month", tasks.booking_lead_time_by_month, S.BOOKING_LEAD_TIME_BY_MONTH_SQL),
    ("airline_on_time_performance", tasks.airline_on_time_performance, S.AIRLINE_ON_TIME_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,task,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, task, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(task(spark, source), sql, source)
