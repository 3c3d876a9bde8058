"""Publishing the warehouse: the audit export, the scheduled report run, dashboard refreshes, JDBC export.

Each publishing job writes its outputs as tables (or a CSV folder) into a
new folder and returns a small summary DataFrame naming what it wrote and
how many rows. Earlier outputs are left in place; readers take the newest.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import flight_dashboard as D
from starmart.plans import flight_reports as R
from starmart.plans import jobs as J
from starmart.plans.flight_cleaning import CLEAN_FLIGHT_COLUMNS
from starmart.plans.flight_warehouse import FlightWarehouse
from starmart.sources.tables import read_audit_csv, write_audit_csv

AUDIT_COLUMNS = (
    "source_file",
    "line_no",
    "departure_datetime",
    "arrival_datetime",
    "booking_datetime",
    "passenger_id",
    "passenger_age",
    "ticket_price_usd_est",
    "status",
)
NULL_TEXT = "NaN"


def flight_audit_export(wh: FlightWarehouse, folder: str) -> DataFrame:
    """Write every cleaned booking row as a headed CSV folder (nulls as ``NaN``) and read it back as text.

    Raises when the folder read back does not hold exactly the cleaned rows.
    """
    clean = wh.clean().select(*CLEAN_FLIGHT_COLUMNS)
    write_audit_csv(clean, folder, NULL_TEXT)
    back = read_audit_csv(wh.spark, folder, CLEAN_FLIGHT_COLUMNS)
    written, expected = back.count(), clean.count()
    if written != expected:
        raise ValueError(f"audit folder {folder} holds {written} rows, expected {expected}")
    return back.select(*AUDIT_COLUMNS)


def _write_all(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    rows = []
    for name, build in tables.items():
        path = f"{folder}/{name}"
        build().write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")


def run_stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def flight_report_script(wh: FlightWarehouse, raw: DataFrame, folder: str) -> DataFrame:
    """The scheduled report run: table counts, the load count, and the five flight reports, each written to ``folder``."""
    from starmart.plans.flight_quality import reconcile_flight_load

    tables = {
        "table_row_counts": lambda: R.table_row_counts(wh),
        "reconcile_flight_load": lambda: reconcile_flight_load(raw, wh),
        "flights_by_status": lambda: R.flights_by_status(wh),
        "top_destinations": lambda: R.top_destinations(wh),
        "flights_by_gender": lambda: R.flights_by_gender(wh),
        "revenue_by_airline": lambda: R.revenue_by_airline(wh),
        "top_routes_per_airline": lambda: R.top_routes_per_airline(wh),
    }
    return _write_all(wh.spark, folder, tables)


def refresh_flight_dashboard(wh: FlightWarehouse, slices: DataFrame, folder: str) -> DataFrame:
    """Recompute every aggregate table behind the flight dashboard into the new folder ``folder``.

    The slice cells are written first and the three slice tables are derived
    from the written cells, so the fact is read once for all of them.
    """
    spark = wh.spark
    cells_summary = _write_all(spark, folder, {"slice_cells": lambda: D.slice_cells(wh)})
    cells = spark.read.parquet(f"{folder}/slice_cells")
    tables = {
        "flights_by_month": lambda: R.flights_by_month(wh),
        "delay_by_month": lambda: R.delay_by_month(wh),
        "flights_by_class": lambda: R.flights_by_class(wh),
        "gender_share": lambda: R.gender_share(wh),
        "delay_by_year_airline": lambda: R.delay_by_year_airline(wh),
        "revenue_by_airline": lambda: R.revenue_by_airline(wh),
        "avg_price_by_month": lambda: R.avg_price_by_month(wh),
        "avg_duration_by_month": lambda: R.avg_duration_by_month(wh),
        "top_destinations": lambda: R.top_destinations(wh),
        "sliced_kpis": lambda: D.sliced_kpis(wh, slices, cells),
        "dash_top_destinations": lambda: D.dash_top_destinations(wh, slices, cells=cells),
        "dash_revenue_by_airline": lambda: D.dash_revenue_by_airline(wh, slices, cells),
    }
    return cells_summary.unionByName(_write_all(spark, folder, tables))


def refresh_jobs_dashboard(mart: J.JobsMart, folder: str) -> DataFrame:
    """Recompute every aggregate table behind the job-postings dashboard from the loaded mart into ``folder``."""
    clean = mart.clean()
    tables = {
        "jobs_by_year": lambda: J.jobs_by_year(clean),
        "ai_intensity_by_seniority": lambda: J.ai_intensity_by_seniority(clean),
        "automation_risk_by_industry": lambda: J.automation_risk_by_industry(clean),
        "salary_by_industry": lambda: J.salary_by_industry(clean),
        "jobs_by_region": lambda: J.jobs_by_region(clean),
        "jobs_by_company_size": lambda: J.jobs_by_company_size(clean),
        "jobs_kpis": lambda: J.jobs_kpis(clean),
        "jobs_ai_by_region_year": lambda: J.jobs_ai_by_region_year(clean),
        "salary_by_industry_seniority": lambda: J.salary_by_industry_seniority(clean),
    }
    return _write_all(mart.spark, folder, tables)


# ---------------------------------------------------------------- JDBC export


def export_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    options: Mapping[str, str],
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Append each table to the relational database at ``url`` (dimensions first, as given).

    Connection options (driver, user, password) come from the caller; rows
    are sent in batches of ``batch_size`` by at most ``writers`` parallel
    connections (the table's partition count when not given).
    """
    for name, df in tables.items():
        out = df.coalesce(writers) if writers else df
        out.write.format("jdbc").mode("append").options(**options).option("url", url).option("dbtable", name).option(
            "batchsize", batch_size
        ).save()


def read_keys_from_database(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str],
    table: str,
    key: str,
    columns: list[str],
    partitions: int = 8,
) -> DataFrame:
    """Read a table's key and natural-key columns back, split into ``partitions`` key ranges read in parallel."""
    bounds = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM "{table}"')
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(**options).option("url", url).option("dbtable", f'"{table}"')
    if lo is not None and hi is not None and hi > lo:
        reader = (
            reader.option("partitionColumn", f'"{key}"')
            .option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1)
            .option("numPartitions", partitions)
        )
    return reader.load().select(F.col(key), *[F.col(c) for c in columns])
