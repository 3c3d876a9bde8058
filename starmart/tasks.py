"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet table per raw input (``flight_bookings``,
``load_runs``, ``customer_records``, ``job_postings``, ``dashboard_slices``),
stored as ``<name>.parquet`` or ``<name>``. Flight and job reports read the
committed star built from that folder, loading it first when it is missing
(see :func:`starmart.plans.flight_warehouse.flight_star`); a finished load
is reused, never rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.partitions import shuffles_sized_for
from starmart.plans import customers as C
from starmart.plans import export_files as X
from starmart.plans import flight_dashboard as D
from starmart.plans import flight_quality as Q
from starmart.plans import flight_repairs as repairs
from starmart.plans import flight_reports as R
from starmart.plans import incremental as I
from starmart.plans import jobs as J
from starmart.plans import passenger_history as H
from starmart.plans import publishing as P
from starmart.plans.flight_cleaning import CLEAN_FLIGHT_COLUMNS, INSTANT_COLUMNS, line_ages, median_age
from starmart.plans.flight_cleaning import clean_flights as _clean_flights
from starmart.plans.flight_warehouse import flight_star, warehouse_folder
from starmart.plans.flight_warehouse import load_flight_warehouse as _load_flight_warehouse
from starmart.sources.tables import (
    read_customer_records,
    read_dashboard_slices,
    read_export_files,
    read_flight_bookings,
    read_job_postings,
)
from starmart.sources.workspace import input_fingerprint, store_folder, stored_table, table_root, work_root

# ------------------------------------------------------------ flight cleaning


def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned booking rows, read from the cleaned table the warehouse load wrote."""
    return flight_star(spark, source_dir).clean().select(*CLEAN_FLIGHT_COLUMNS)


def clean_flights_unstored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned booking rows computed directly from the raw lines, without writing anything."""
    return _clean_flights(read_flight_bookings(spark, source_dir))


def load_flight_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_flight_warehouse(spark, source_dir)


def _wh_table(name):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return flight_star(spark, source_dir).table(name)

    run.__name__ = name
    run.__doc__ = f"The warehouse table {name}."
    return run


dim_airport = _wh_table("dim_airport")
dim_airline = _wh_table("dim_airline")
dim_passenger = _wh_table("dim_passenger")
dim_channel = _wh_table("dim_channel")
dim_cabin = _wh_table("dim_cabin")
dim_time = _wh_table("dim_time")
fact_flights = _wh_table("fact_flights")


# ----------------------------------------------------------------- export files


def load_flight_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned records of the latest delivery of every export file, after loading the star from them."""
    deliveries = read_export_files(spark, source_dir)
    folder = f"{work_root(spark)}/flight_exports/{input_fingerprint(spark, table_root(deliveries.inputFiles()))}"
    return X.load_export_files(spark, deliveries, folder).clean().select(*CLEAN_FLIGHT_COLUMNS)


def strict_export_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery: whether its facts were loaded or the delivery refused, and whether they are current."""
    folder = store_folder(spark, "strict_exports", f"{source_dir}/export_files")
    store = X.load_strictly(spark, read_export_files(spark, source_dir), folder)
    return store.log().select("delivery_id", "source_file", "status", "records", "bad_records", "current")


def export_delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each corrected delivery of an export file changes against the one before it."""
    return X.delivery_changes(read_export_files(spark, source_dir))


# --------------------------------------------------------------- flight reports


def _on_star(report):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(flight_star(spark, source_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


table_row_counts = _on_star(R.table_row_counts)
flights_by_status = _on_star(R.flights_by_status)
top_destinations = _on_star(R.top_destinations)
flights_by_gender = _on_star(R.flights_by_gender)
revenue_by_airline = _on_star(R.revenue_by_airline)
top_routes_per_airline = _on_star(R.top_routes_per_airline)
flights_by_month = _on_star(R.flights_by_month)
delay_by_month = _on_star(R.delay_by_month)
flights_by_class = _on_star(R.flights_by_class)
gender_share = _on_star(R.gender_share)
delay_by_year_airline = _on_star(R.delay_by_year_airline)
avg_price_by_month = _on_star(R.avg_price_by_month)
avg_duration_by_month = _on_star(R.avg_duration_by_month)
airline_monthly_scorecard = _on_star(R.airline_monthly_scorecard)
route_revenue_by_month = _on_star(R.route_revenue_by_month)
cancellation_rate_by_route = _on_star(R.cancellation_rate_by_route)
delay_by_departure_hour = _on_star(R.delay_by_departure_hour)
passenger_travel_summary = _on_star(R.passenger_travel_summary)
approx_distinct_passengers_by_month = _on_star(R.approx_distinct_passengers_by_month)
approx_delay_quantiles_by_airline = _on_star(R.approx_delay_quantiles_by_airline)
approx_top_routes = _on_star(R.approx_top_routes)
booking_lead_time_by_month = _on_star(R.booking_lead_time_by_month)
airline_on_time_performance = _on_star(R.airline_on_time_performance)
check_fact_foreign_keys = _on_star(Q.check_fact_foreign_keys)
star_flat_consistency = _on_star(Q.star_flat_consistency)


def _on_slices(report):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(flight_star(spark, source_dir), read_dashboard_slices(spark, source_dir))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


dashboard_extract = _on_star(D.stored_extract)
sliced_kpis = _on_slices(D.sliced_kpis)
dash_top_destinations = _on_slices(D.dash_top_destinations)
dash_revenue_by_airline = _on_slices(D.dash_revenue_by_airline)
sliced_fact_members = _on_slices(D.sliced_fact_members)


# --------------------------------------------------------------- flight quality


def flight_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.flight_null_profile(read_flight_bookings(spark, source_dir))


def check_column_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values over their declared length, and the verdict on the load recorded beside its tables."""
    wh = flight_star(spark, source_dir)
    report = Q.check_column_lengths(wh.clean(), read_flight_bookings(spark, source_dir))
    Q.record_length_verdict(report, f"{wh.location}/length_checks/run-{P.run_stamp()}")
    return report


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.timestamp_parse_failures(read_flight_bookings(spark, source_dir))


def numeric_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.numeric_parse_failures(read_flight_bookings(spark, source_dir), read_customer_records(spark, source_dir))


def batch_load_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.batch_load_quality(read_flight_bookings(spark, source_dir))


def passenger_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.passenger_conflicts(flight_star(spark, source_dir).clean())


def airline_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.airline_name_conflicts(flight_star(spark, source_dir).clean())


def passenger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every passenger's attributes with its period, read from the table the job wrote."""
    raw = read_flight_bookings(spark, source_dir)
    return stored_table(spark, f"{warehouse_folder(spark, raw)}-passengers", "passenger_history", lambda: H.passenger_history(raw))


def repair_flight_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking line's instants after repair and what became of them; the table written has all cleaned columns."""
    raw = read_flight_bookings(spark, source_dir)
    build = lambda: repairs.repair_flight_dates(raw, median_age(line_ages(raw)))
    with shuffles_sized_for(spark, raw.count()):
        table = stored_table(spark, f"{warehouse_folder(spark, raw)}-repaired", "repaired_flights", build)
    return table.select("source_file", "line_no", *INSTANT_COLUMNS, "outcome")


def reconcile_flight_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.reconcile_flight_load(read_flight_bookings(spark, source_dir), flight_star(spark, source_dir))


def median_passenger_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.median_passenger_age(read_flight_bookings(spark, source_dir))


def approx_median_passenger_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.approx_median_passenger_age(read_flight_bookings(spark, source_dir))


def incremental_flight_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process the load requests in order against the booking lines; one row per run."""
    return I.incremental_flight_load(spark, source_dir)


def merge_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension after merging later files' codes into one built from earlier files."""
    return I.merge_airport_members(spark, source_dir)


# ------------------------------------------------------------------ publishing


def flight_audit_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows written as a headed CSV folder (nulls as NaN), read back as text."""
    wh = flight_star(spark, source_dir)
    return P.flight_audit_export(wh, f"{wh.location}/exports/audit-{P.run_stamp()}")


def flight_report_script(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled flight report run; one row per report table written."""
    wh = flight_star(spark, source_dir)
    raw = read_flight_bookings(spark, source_dir)
    return P.flight_report_script(wh, raw, f"{wh.location}/reports/run-{P.run_stamp()}")


def refresh_flight_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aggregate table behind the flight dashboard, recomputed; one row per table."""
    wh = flight_star(spark, source_dir)
    slices = read_dashboard_slices(spark, source_dir)
    return P.refresh_flight_dashboard(wh, slices, f"{wh.location}/dashboard/run-{P.run_stamp()}")


def refresh_jobs_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aggregate table behind the job-postings dashboard, recomputed; one row per table."""
    mart = J.jobs_mart(spark, source_dir)
    return P.refresh_jobs_dashboard(mart, f"{mart.location}/dashboard/run-{P.run_stamp()}")


# ------------------------------------------------------------------ customers


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, validated and normalised customers, read from the table the cleaning wrote."""
    return C.stored_clean_customers(spark, source_dir)


def customer_cleaning_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row before and after cleaning, or why it was removed."""
    return C.customer_cleaning_review(read_customer_records(spark, source_dir))


def customer_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_duplicate_report(read_customer_records(spark, source_dir))


def customer_spend_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_spend_by_city(C.stored_clean_customers(spark, source_dir))


def customer_signups_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_signups_by_month(C.stored_clean_customers(spark, source_dir))


# ----------------------------------------------------------------------- jobs


def clean_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings (repeats kept), read from the table the job-postings load wrote."""
    return J.jobs_mart(spark, source_dir).clean()


def duplicate_job_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.duplicate_job_ids(read_job_postings(spark, source_dir))


def job_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.job_null_profile(read_job_postings(spark, source_dir))


def load_jobs_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.load_jobs_mart(spark, source_dir)


def _jobs_table(name):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return J.jobs_mart(spark, source_dir).table(name)

    run.__name__ = name
    run.__doc__ = f"The job-postings star table {name}."
    return run


dim_job_industry = _jobs_table("dim_job_industry")
dim_job_location = _jobs_table("dim_job_location")
dim_job_title = _jobs_table("dim_job_title")
dim_job_seniority = _jobs_table("dim_job_seniority")
dim_job_company = _jobs_table("dim_job_company")
dim_job_date = _jobs_table("dim_job_date")
fact_jobs = _jobs_table("fact_jobs")


def _on_jobs(report):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(J.jobs_mart(spark, source_dir).clean())

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


jobs_by_year = _on_jobs(J.jobs_by_year)
ai_intensity_by_seniority = _on_jobs(J.ai_intensity_by_seniority)
automation_risk_by_industry = _on_jobs(J.automation_risk_by_industry)
salary_by_industry = _on_jobs(J.salary_by_industry)
jobs_by_region = _on_jobs(J.jobs_by_region)
jobs_by_company_size = _on_jobs(J.jobs_by_company_size)
jobs_kpis = _on_jobs(J.jobs_kpis)
jobs_ai_by_region_year = _on_jobs(J.jobs_ai_by_region_year)
salary_by_industry_seniority = _on_jobs(J.salary_by_industry_seniority)
approx_salary_quantiles_by_industry = _on_jobs(J.approx_salary_quantiles_by_industry)
ai_skill_demand_by_year = _on_jobs(J.ai_skill_demand_by_year)
