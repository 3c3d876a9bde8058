"""Cleaning raw booking lines into typed, standardised booking rows.

A raw line is text exactly as exported. Cleaning is one projection over the
deduplicated lines, plus one small aggregate for the median age used to fill
missing ages:

* empty, whitespace-only and null-token cells become null;
* airport codes are trimmed and upper-cased, so padding and case variants merge;
* prices, ages, minutes and bag counts are parsed (decimal comma accepted, junk null);
* instants are parsed from the accepted layouts (ambiguous slash dates month first);
* gender is standardised (``MASCULINO`` to ``M``, ``FEMENINO`` to ``F``, missing ``Unknown``);
* airline names are title-cased per run of letters and right-trimmed;
* missing nationality, sales channel and seat become ``Unknown``, missing
  duration and delay 0, missing age the exact median age of all lines;
* status is upper-cased and right-trimmed.

Repeated lines (same file, same line number) are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import (
    FLIGHT_INSTANT_FORMATS,
    map_values,
    null_if_missing,
    parse_decimal,
    parse_instant,
    parse_whole_number,
    rtrim_text,
    title_case,
    trim_text,
)
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS

LINE_KEY = ("source_file", "line_no")
INSTANT_COLUMNS = ("departure_datetime", "arrival_datetime", "booking_datetime")
GENDER_SYNONYMS = {"MASCULINO": "M", "FEMENINO": "F"}
UNKNOWN = "Unknown"

# Cleaned booking rows, in warehouse order.
CLEAN_FLIGHT_COLUMNS: tuple[str, ...] = (
    "source_file",
    "line_no",
    "airline_code",
    "airline_name",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
    "arrival_datetime",
    "booking_datetime",
    "passenger_id",
    "passenger_gender",
    "passenger_age",
    "passenger_nationality",
    "sales_channel",
    "payment_method",
    "cabin_class",
    "aircraft_type",
    "seat",
    "flight_number",
    "status",
    "ticket_price",
    "ticket_price_usd_est",
    "duration_min",
    "delay_min",
    "bags_total",
    "bags_checked",
)


def distinct_lines(raw: DataFrame, columns=None) -> DataFrame:
    """One row per (source_file, line_no), keeping the line key and ``columns`` (default: all).

    Repeated lines are exact copies of each other, so dropping repeated whole
    rows keeps one per line. That plans as a hash aggregate on the row itself;
    deduplicating on the key alone would need ``first()`` of every other
    column, which Spark can only run as a sort-based aggregate.
    """
    keep = list(LINE_KEY) + [c for c in (columns if columns is not None else raw.columns) if c not in LINE_KEY]
    return raw.select(*keep).dropDuplicates()


def first_copy_per_line(lines: DataFrame) -> DataFrame:
    """Keep one copy of each (source_file, line_no), all columns, in line order.

    Numbering the copies of a line with ``row_number`` over a window on the
    line key is a streaming pass over rows sorted by that key; Spark adds a
    per-group limit before it, and when the input is already range
    partitioned on the key it needs no shuffle of its own. Its output stays
    sorted by the key.
    """
    copies = Window.partitionBy(*LINE_KEY).orderBy(*LINE_KEY)
    return lines.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")


def null_missing(raw: DataFrame, columns=FLIGHT_SOURCE_COLUMNS) -> DataFrame:
    """Empty, whitespace-only and null-token cells of ``columns`` become null; other columns pass."""
    cols = set(columns)
    return raw.select(*[null_if_missing(F.col(c)).alias(c) if c in cols else F.col(c) for c in raw.columns])


# Columns parsed from text into another type; a present value that does not
# parse becomes null and is counted as a parse failure.
PARSED_COLUMNS = (
    "departure_datetime",
    "arrival_datetime",
    "booking_datetime",
    "passenger_age",
    "ticket_price",
    "ticket_price_usd_est",
    "duration_min",
    "delay_min",
    "bags_total",
    "bags_checked",
)


def standard_gender(c: Column) -> Column:
    """Upper-cased gender with its synonyms mapped; null stays null."""
    return map_values(F.upper(trim_text(c)), GENDER_SYNONYMS)


def standardise(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, standardised rows from lines whose missing cells are already null.

    ``passenger_age`` is parsed but not yet filled; ``received_at`` is kept
    when present, and so are the ``keep`` columns.
    """
    c = F.col
    out = {
        "source_file": c("source_file"),
        "line_no": c("line_no").cast("bigint"),
        "airline_code": c("airline_code"),
        "airline_name": F.coalesce(rtrim_text(title_case(c("airline_name"))), F.lit(UNKNOWN)),
        "origin_airport": F.upper(trim_text(c("origin_airport"))),
        "destination_airport": F.upper(trim_text(c("destination_airport"))),
        "departure_datetime": parse_instant(c("departure_datetime"), FLIGHT_INSTANT_FORMATS),
        "arrival_datetime": parse_instant(c("arrival_datetime"), FLIGHT_INSTANT_FORMATS),
        "booking_datetime": parse_instant(c("booking_datetime"), FLIGHT_INSTANT_FORMATS),
        "passenger_id": c("passenger_id"),
        "passenger_gender": F.coalesce(standard_gender(c("passenger_gender")), F.lit(UNKNOWN)),
        "passenger_age": parse_decimal(c("passenger_age")),
        "passenger_nationality": F.coalesce(c("passenger_nationality"), F.lit(UNKNOWN)),
        "sales_channel": F.coalesce(c("sales_channel"), F.lit(UNKNOWN)),
        "payment_method": c("payment_method"),
        "cabin_class": c("cabin_class"),
        "aircraft_type": c("aircraft_type"),
        "seat": F.coalesce(c("seat"), F.lit(UNKNOWN)),
        "flight_number": c("flight_number"),
        "status": F.upper(rtrim_text(c("status"))),
        "ticket_price": parse_decimal(c("ticket_price")),
        "ticket_price_usd_est": parse_decimal(c("ticket_price_usd_est")),
        "duration_min": F.coalesce(parse_decimal(c("duration_min")), F.lit(0.0)),
        "delay_min": F.coalesce(parse_decimal(c("delay_min")), F.lit(0.0)),
        "bags_total": parse_whole_number(c("bags_total")),
        "bags_checked": parse_whole_number(c("bags_checked")),
    }
    cols = [expr.alias(name) for name, expr in out.items()]
    if "received_at" in lines.columns:
        cols.append(F.col("received_at"))
    return lines.select(*cols, *keep)


# Parsed columns in which standardise fills what is missing, so that a failure shows only before.
FILLED_COLUMNS = ("duration_min", "delay_min")


def standardise_with_marks(lines: DataFrame) -> DataFrame:
    """:func:`standardise`, plus ``_present`` and ``_failed``: a bit for each parsed column whose text was there or unreadable."""

    def bits(conditions: dict[str, Column]) -> Column:
        return sum((F.when(c, 1 << PARSED_COLUMNS.index(name)).otherwise(0) for name, c in conditions.items()), F.lit(0))

    marked = lines.withColumns({
        "_present": bits({c: F.col(c).isNotNull() for c in PARSED_COLUMNS}),
        "_early": bits({c: F.col(c).isNotNull() & parse_decimal(c).isNull() for c in FILLED_COLUMNS}),
    })
    typed = standardise(marked, keep=("_present", "_early"))
    missing = bits({c: F.col(c).isNull() for c in PARSED_COLUMNS if c not in FILLED_COLUMNS})
    return typed.withColumn("_failed", F.col("_early").bitwiseOR(F.col("_present").bitwiseAND(missing))).drop("_early")


def parse_profile(marked: DataFrame) -> DataFrame:
    """Per parsed column, values present and values that could not be read, from the marks of the cleaned rows."""
    counts = []
    for i, name in enumerate(PARSED_COLUMNS):
        times = lambda mark: F.count_if(F.getbit(mark, F.lit(i)) == 1)
        counts.append(F.struct(F.lit(name).alias("column_name"), times("_present").alias("present"), times("_failed").alias("failed")))
    return marked.agg(F.array(*counts).alias("c")).select(F.inline("c"))


def median_age(standardised: DataFrame) -> float | None:
    """Exact interpolated median of the parsed ages, over booking lines (not distinct passengers).

    Spark's ``median`` keeps a count per distinct value and combines partial
    counts on the map side; ages have few distinct values, so the shuffled
    state is tiny. Only the one resulting number reaches the Spark driver.
    """
    return standardised.agg(F.median("passenger_age").alias("m")).first()["m"]


def line_ages(raw: DataFrame) -> DataFrame:
    """The parsed age of every distinct booking line (null where missing or not a number)."""
    lines = null_missing(distinct_lines(raw, ["passenger_age"]), ["passenger_age"])
    return lines.select(parse_decimal("passenger_age").alias("passenger_age"))


def fill_age(standardised: DataFrame, median: float | None) -> DataFrame:
    return standardised.withColumn(
        "passenger_age", F.coalesce(F.col("passenger_age"), F.lit(median).cast("double"))
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicated, standardised lines with the age not yet filled (input to the median and the fill)."""
    return standardise(null_missing(distinct_lines(raw)))


def clean_flights(raw: DataFrame, median: float | None = None, keep_received_at: bool = False) -> DataFrame:
    """Cleaned booking rows; computes the median age first unless it is given."""
    std = clean_lines(raw)
    if median is None:
        median = median_age(line_ages(raw))
    cols = list(CLEAN_FLIGHT_COLUMNS) + (["received_at"] if keep_received_at and "received_at" in std.columns else [])
    return fill_age(std, median).select(*cols)
