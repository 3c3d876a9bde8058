"""The audit export round-trips the cleaned rows; report and dashboard runs write every table."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import tasks
from starmart.plans.flight_cleaning import CLEAN_FLIGHT_COLUMNS
from starmart.plans.flight_warehouse import flight_star
from starmart.sources.tables import read_audit_csv, write_audit_csv


def test_audit_export_renders_every_cleaned_value_or_nan(spark, sf001):
    back = tasks.flight_audit_export(spark, sf001)
    clean = flight_star(spark, sf001).clean()
    rendered = clean.select(
        *[
            F.coalesce(
                (F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c.endswith("_datetime") else F.col(c).cast("string")),
                F.lit("NaN"),
            ).alias(c)
            for c in back.columns
        ]
    )
    assert back.count() == clean.count()
    assert back.exceptAll(rendered).count() == 0 and rendered.exceptAll(back).count() == 0


def test_audit_export_parses_back_to_the_cleaned_rows(spark, sf001):
    wh = flight_star(spark, sf001)
    from starmart.plans import publishing as P

    folder = f"{wh.location}/exports/roundtrip-{P.run_stamp()}"
    P.flight_audit_export(wh, folder)
    text = read_audit_csv(spark, folder, CLEAN_FLIGHT_COLUMNS)
    clean = wh.clean().select(*CLEAN_FLIGHT_COLUMNS)
    parsed = text.select(
        *[
            F.when(F.col(f.name) != "NaN", F.col(f.name)).cast(f.dataType).alias(f.name)
            if f.dataType.simpleString() != "string"
            else F.when(F.col(f.name) != "NaN", F.col(f.name)).alias(f.name)
            for f in clean.schema.fields
        ]
    )
    assert parsed.exceptAll(clean).count() == 0 and clean.exceptAll(parsed).count() == 0


def test_report_and_dashboard_runs_write_every_table(spark, sf001):
    reports = {r.table_name: r.row_count for r in tasks.flight_report_script(spark, sf001).collect()}
    assert set(reports) == {
        "table_row_counts",
        "reconcile_flight_load",
        "flights_by_status",
        "top_destinations",
        "flights_by_gender",
        "revenue_by_airline",
        "top_routes_per_airline",
    }
    assert reports["table_row_counts"] == 7 and reports["top_destinations"] == 5
    dash = {r.table_name: r.row_count for r in tasks.refresh_flight_dashboard(spark, sf001).collect()}
    assert dash["sliced_kpis"] == spark.read.parquet(f"{sf001}/dashboard_slices.parquet").count()
    jobs = {r.table_name: r.row_count for r in tasks.refresh_jobs_dashboard(spark, sf001).collect()}
    assert jobs["jobs_kpis"] == 1


def test_audit_files_keep_line_breaks_quotes_and_backslashes(spark, scratch):
    texts = ["a\nb", "\r\n", 'say "x",\n"', "\\", "\\n", "\\\\n\\b\n\\", " padded ", "é", "NaN"]
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "id string, text string")
    write_audit_csv(rows, f"{scratch}/audit")
    assert [r.text for r in read_audit_csv(spark, f"{scratch}/audit", ["id", "text"]).orderBy("id").collect()] == texts
    assert spark.read.text(f"{scratch}/audit").where("value <> 'id,text'").count() == len(texts)
