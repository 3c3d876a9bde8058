"""Load monitoring and data-quality reports for the flight warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    FLIGHT_INSTANT_FORMATS,
    is_blank,
    is_null_token,
    is_plain_decimal,
    null_if_missing,
    parse_decimal,
    parse_instant,
    parse_whole_number,
    swapped_reading_used,
)
from starmart.functions import to_money
from starmart.operators.aggregates import top_k, top_n_per_group
from starmart.operators.quality import foreign_key_report, length_report, profile_columns
from starmart.plans import flight_reports as R
from starmart.plans.flight_cleaning import INSTANT_COLUMNS, LINE_KEY, distinct_lines, line_ages, null_missing
from starmart.plans.flight_warehouse import FACT_KEY_ROLES, FlightWarehouse
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS

# Declared text lengths of the warehouse columns, in characters, keyed by
# warehouse column name, with the cleaned booking column(s) holding its values.
DECLARED_LENGTHS: dict[str, tuple[int, tuple[str, ...]]] = {
    "airport_code": (10, ("origin_airport", "destination_airport")),
    "passenger_id": (50, ("passenger_id",)),
    "gender": (10, ("passenger_gender",)),
    "nationality": (50, ("passenger_nationality",)),
    "airline_code": (10, ("airline_code",)),
    "airline_name": (100, ("airline_name",)),
    "cabin_class": (50, ("cabin_class",)),
    "aircraft_type": (50, ("aircraft_type",)),
    "seat": (10, ("seat",)),
    "sales_channel": (50, ("sales_channel",)),
    "payment_method": (50, ("payment_method",)),
    "flight_number": (20, ("flight_number",)),
    "status": (20, ("status",)),
}
# Columns that identify dimension members; a longer value there rejects the load.
KEY_COLUMNS = ("airport_code", "passenger_id", "airline_code")
INTEGER_COLUMNS = ("bags_total", "bags_checked")
NUMERIC_COLUMNS = ("ticket_price", "ticket_price_usd_est", "passenger_age", "duration_min", "delay_min", "bags_total", "bags_checked")
LATE_AFTER_DAYS = 7


def flight_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw booking column (every stored line): nulls, blank values and exact null tokens."""
    measures = {
        "null_values": lambda c: c.isNull(),
        "blank_values": lambda c: c.isNotNull() & is_blank(c),
        "token_values": lambda c: is_null_token(c),
    }
    return profile_columns(raw, measures, FLIGHT_SOURCE_COLUMNS).select(
        "column_name", "rows", "null_values", "blank_values", "token_values"
    )


def check_column_lengths(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Per declared warehouse column: non-null values checked and values over the length limit.

    Plus one row per bag-count column: values present in the raw lines that
    do not parse as integers.
    """
    # A warehouse column may gather values from several cleaned columns (an
    # airport code is an origin or a destination): each source is checked
    # under its own alias, then the counts are added up per warehouse column.
    sources = [(name, i, src) for name, (_, srcs) in DECLARED_LENGTHS.items() for i, src in enumerate(srcs)]
    renamed = clean.select(*[F.col(src).alias(f"{name}__{i}") for name, i, src in sources])
    limits = {f"{name}__{i}": DECLARED_LENGTHS[name][0] for name, i, _ in sources}
    per_source = length_report(renamed, limits).withColumn("column_name", F.regexp_replace("column_name", "__[0-9]+$", ""))
    text_rows = per_source.groupBy("column_name", "max_length").agg(
        F.sum("checked").cast("bigint").alias("checked"), F.sum("too_long").cast("bigint").alias("too_long")
    ).select("column_name", "max_length", "checked", "too_long", F.lit(0).cast("bigint").alias("not_integer"))
    lines = null_missing(distinct_lines(raw, INTEGER_COLUMNS), INTEGER_COLUMNS)
    measures = {
        "checked": lambda c: c.isNotNull(),
        "not_integer": lambda c: c.isNotNull() & parse_whole_number(c).isNull(),
    }
    int_rows = profile_columns(lines, measures, INTEGER_COLUMNS).select(
        "column_name",
        F.lit(None).cast("int").alias("max_length"),
        "checked",
        F.lit(0).cast("bigint").alias("too_long"),
        "not_integer",
    )
    return text_rows.unionByName(int_rows).orderBy("column_name")


def record_length_verdict(report: DataFrame, folder: str) -> DataFrame:
    """Write whether a load is accepted, by its column report, as a new table ``folder``; return that table.

    A load is REJECTED when a key column holds values over their declared
    length, which ``reasons`` then names. Its tables stay as they are.
    """
    too_long = F.col("column_name").isin(*KEY_COLUMNS) & (F.col("too_long") > 0)
    reason = F.when(too_long, F.concat_ws("=", "column_name", "too_long"))
    verdict = report.agg(F.array_sort(F.collect_list(reason)).alias("reasons")).select(
        F.when(F.size("reasons") > 0, "REJECTED").otherwise("ACCEPTED").alias("verdict"), "reasons"
    )
    verdict.write.parquet(folder)
    return report.sparkSession.read.parquet(folder)


def timestamp_parse_failures(raw: DataFrame) -> DataFrame:
    """Per export file and instant column: values present, values failing to parse, slash values read month first."""
    lines = null_missing(distinct_lines(raw, INSTANT_COLUMNS), INSTANT_COLUMNS)
    stacked = lines.select(
        "source_file",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).isNotNull().alias("present"),
                        (F.col(c).isNotNull() & parse_instant(F.col(c), FLIGHT_INSTANT_FORMATS).isNull()).alias("failed"),
                        F.coalesce(swapped_reading_used(F.col(c), FLIGHT_INSTANT_FORMATS), F.lit(False)).alias("month_first"),
                    )
                    for c in INSTANT_COLUMNS
                ]
            )
        ).alias("v"),
    ).select("source_file", "v.*")
    return (
        stacked.groupBy("source_file", "column_name")
        .agg(
            F.count_if("present").alias("present"),
            F.count_if("failed").alias("failed"),
            F.count_if("month_first").alias("month_first"),
        )
        .orderBy("source_file", "column_name")
    )


def numeric_parse_failures(raw_flights: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per numeric column: values present and values that are not plain decimals after the decimal-comma rule."""
    measures = {
        "present": lambda c: c.isNotNull(),
        "failed": lambda c: c.isNotNull() & ~is_plain_decimal(c),
    }
    flights = null_missing(distinct_lines(raw_flights, NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    f = profile_columns(flights, measures, NUMERIC_COLUMNS).select(
        F.lit("flight_bookings").alias("table_name"), "column_name", "present", "failed"
    )
    customers = raw_customers.select(null_if_missing(F.col("gasto_q")).alias("gasto_q"))
    c = profile_columns(customers, measures, ["gasto_q"]).select(
        F.lit("customer_records").alias("table_name"), "column_name", "present", "failed"
    )
    return f.unionByName(c).orderBy("table_name", "column_name")


def batch_load_quality(raw: DataFrame) -> DataFrame:
    """Per export file: lines, distinct lines, repeats, late lines, lines with bad instants or bad USD prices.

    Lines are first collapsed per (file, line number), which is a shuffle on
    a nearly unique key; the per-file totals then aggregate map-side, so a
    file holding a large share of all lines does not land on one task.
    """
    # Copies of a line are identical, so grouping on the line with the
    # columns it needs keeps one row per line (a hash aggregate).
    per_line = raw.groupBy(*LINE_KEY, "received_at", *INSTANT_COLUMNS, "ticket_price_usd_est").agg(
        F.count(F.lit(1)).alias("copies")
    )
    cleaned = null_missing(per_line, (*INSTANT_COLUMNS, "ticket_price_usd_est"))
    parsed = {c: parse_instant(F.col(c), FLIGHT_INSTANT_FORMATS) for c in INSTANT_COLUMNS}
    bad_instant = F.lit(False)
    for c in INSTANT_COLUMNS:
        bad_instant = bad_instant | (F.col(c).isNotNull() & parsed[c].isNull())
    booked = parsed["booking_datetime"]
    late = booked.isNotNull() & (booked < F.col("received_at") - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    bad_price = F.col("ticket_price_usd_est").isNotNull() & parse_decimal(F.col("ticket_price_usd_est")).isNull()
    return (
        cleaned.groupBy("source_file")
        .agg(
            F.sum("copies").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(late).alias("late_lines"),
            F.count_if(bad_instant).alias("bad_instants"),
            F.count_if(bad_price).alias("bad_prices"),
        )
        .select(
            "source_file",
            "lines",
            "distinct_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
            "late_lines",
            "bad_instants",
            "bad_prices",
        )
        .orderBy("source_file")
    )


def passenger_conflicts(clean: DataFrame) -> DataFrame:
    """Passenger ids whose cleaned bookings disagree on (gender, age, nationality), with the number of variants."""
    per_triple = clean.where(F.col("passenger_id").isNotNull()).groupBy(
        "passenger_id", "passenger_gender", "passenger_age", "passenger_nationality"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_triple.groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("bookings"))
        .where(F.col("variants") > 1)
        .orderBy("passenger_id")
    )


def airline_name_conflicts(clean: DataFrame) -> DataFrame:
    """Airline codes seen with more than one cleaned name, and the name the dimension keeps (the smallest)."""
    per_name = clean.where(F.col("airline_code").isNotNull()).groupBy("airline_code", "airline_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_name.groupBy("airline_code")
        .agg(F.count(F.lit(1)).alias("names"), F.min("airline_name").alias("kept_name"))
        .where(F.col("names") > 1)
        .orderBy("airline_code")
    )


def reconcile_flight_load(raw: DataFrame, wh: FlightWarehouse) -> DataFrame:
    """Distinct source lines against fact rows; complete when none is missing.

    Both sides are one-number aggregates; the two numbers are combined on the
    Spark driver into the one-row answer.
    """
    source = raw.select(*LINE_KEY).distinct().count()
    facts = wh.fact.count()
    spark: SparkSession = raw.sparkSession
    return spark.createDataFrame(
        [(int(source), int(facts), int(source - facts), bool(source == facts))],
        "source_lines bigint, fact_rows bigint, missing bigint, complete boolean",
    )


def check_fact_foreign_keys(wh: FlightWarehouse) -> DataFrame:
    """Per fact key role: facts checked, null keys, and keys naming no dimension row."""
    sizes = {row["table_name"]: row["row_count"] for row in wh.summary().collect()}
    return foreign_key_report(wh.fact, sizes, FACT_KEY_ROLES).orderBy("role")


def median_passenger_age(raw: DataFrame) -> DataFrame:
    """Exact median of parsed ages over distinct booking lines, and the integer the passenger dimension stores."""
    ages = line_ages(raw).withColumnRenamed("passenger_age", "age")
    return ages.agg(F.count("age").alias("rows_with_age"), F.median("age").alias("median_age")).select(
        "rows_with_age", "median_age", F.floor("median_age").cast("int").alias("stored_age")
    )


def approx_median_passenger_age(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median age from a Greenwald-Khanna sketch (rank error at most 1/accuracy of the count)."""
    ages = line_ages(raw).withColumnRenamed("passenger_age", "age")
    return ages.agg(
        F.count("age").alias("rows_with_age"), F.percentile_approx("age", 0.5, accuracy).alias("approx_median_age")
    )


# ------------------------------------------------------------- star vs. flat

CONSISTENCY_REPORTS = (
    "flights_by_status",
    "top_destinations",
    "flights_by_gender",
    "revenue_by_airline",
    "top_routes_per_airline",
    "flights_by_month",
)


def _flat_reports(wh: FlightWarehouse) -> dict[str, DataFrame]:
    """The consistency reports recomputed on cleaned rows, with each dimension's kept attribute per natural key."""

    clean = wh.clean()
    kept_gender = wh.dim("passenger").select("passenger_id", "gender")
    kept_name = wh.dim("airline").select("airline_code", F.col("airline_name").alias("kept"))
    flown = clean.where(F.col("status").isNotNull() & (F.col("status") != R.CANCELLED))
    # Cleaned rows are aggregated on their natural keys first; only those
    # aggregates meet the dimensions for the kept attribute.
    per_route = (
        flown.where(F.col("airline_code").isNotNull() & F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("airline_code", "origin_airport", "destination_airport")
        .agg(F.sum(to_money("ticket_price_usd_est")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    )
    routes = (
        per_route.join(kept_name, "airline_code")
        .groupBy(F.col("kept").alias("airline_name"), F.col("origin_airport").alias("origin"), F.col("destination_airport").alias("destination"))
        .agg(F.sum("_c").cast("double").alias("revenue"), F.sum("_n").cast("bigint").alias("flights"))
    )
    per_code = (
        clean.where(F.col("airline_code").isNotNull())
        .groupBy("airline_code")
        .agg(F.sum(to_money("ticket_price_usd_est")).alias("_c"), F.count("ticket_price_usd_est").alias("_n"))
    )
    revenue = (
        per_code.join(kept_name, "airline_code")
        .groupBy(F.col("kept").alias("airline_name"))
        .agg(F.sum("_c").alias("_c"), F.sum("_n").alias("_n"))
        .select("airline_name", F.col("_c").cast("double").alias("revenue"),
                F.try_divide(F.col("_c").cast("double"), F.when(F.col("_n") > 0, F.col("_n")).cast("double")).alias("avg_price"))
    )
    per_passenger = clean.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id").agg(F.count(F.lit(1)).alias("_n"))
    genders = per_passenger.join(kept_gender, "passenger_id").groupBy("gender").agg(F.sum("_n").cast("bigint").alias("flights"))
    dep = clean.where(F.col("departure_datetime").isNotNull()).select(
        F.year("departure_datetime").alias("year"), F.month("departure_datetime").alias("month")
    )
    months = dep.groupingSets([["year", "month"], []], "year", "month").agg(F.count(F.lit(1)).alias("flights"))
    return {
        "flights_by_status": clean.groupBy("status").agg(F.count(F.lit(1)).alias("flights")),
        "top_destinations": top_k(
            clean.where(F.col("destination_airport").isNotNull())
            .groupBy(F.col("destination_airport").alias("airport_code"))
            .agg(F.count(F.lit(1)).alias("flights")),
            [F.desc("flights"), F.asc("airport_code")],
            5,
        ),
        "flights_by_gender": genders,
        "revenue_by_airline": revenue,
        "top_routes_per_airline": top_n_per_group(
            routes, ["airline_name"], [F.desc_nulls_last("revenue"), F.asc("origin"), F.asc("destination")], 3, "route_rank"
        ).select("airline_name", "origin", "destination", "revenue", "flights", F.col("route_rank").cast("int")),
        "flights_by_month": months.select(F.col("year").cast("int"), F.col("month").cast("int"), "flights"),
    }


def star_flat_consistency(wh: FlightWarehouse) -> DataFrame:
    """For each report: row counts on the star and on flat cleaned rows, and rows found on one side only."""
    star = {
        "flights_by_status": R.flights_by_status(wh),
        "top_destinations": R.top_destinations(wh),
        "flights_by_gender": R.flights_by_gender(wh),
        "revenue_by_airline": R.revenue_by_airline(wh),
        "top_routes_per_airline": R.top_routes_per_airline(wh),
        "flights_by_month": R.flights_by_month(wh),
    }
    flat = _flat_reports(wh)
    rows = []
    for name in CONSISTENCY_REPORTS:
        s = star[name]
        f = flat[name].select(*s.columns)
        s_n, f_n = s.count(), f.count()
        mismatched = s.exceptAll(f).count() + f.exceptAll(s).count()
        rows.append((name, s_n, f_n, mismatched, mismatched == 0))
    spark = wh.spark
    return spark.createDataFrame(
        rows, "report string, star_rows bigint, flat_rows bigint, mismatched_rows bigint, consistent boolean"
    )
