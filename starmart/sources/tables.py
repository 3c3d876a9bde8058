"""Reading raw inputs and writing warehouse tables.

Raw files arrive as text: every source column is read with an explicit
all-string schema so that nothing is guessed (no schema inference pass over
the data) and dirty values survive to the cleaning step, where they are
parsed and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import NULL_TOKENS

# Columns of a booking export file, in file order.
FLIGHT_SOURCE_COLUMNS: tuple[str, ...] = (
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
# Columns added when a line is ingested: which file, which line, when the file arrived.
FLIGHT_INGEST_COLUMNS: tuple[str, ...] = ("source_file", "line_no", "received_at")

CUSTOMER_SOURCE_COLUMNS: tuple[str, ...] = (
    "id_cliente",
    "nombre",
    "genero",
    "gasto_q",
    "ciudad",
    "fecha_registro",
    "categoria",
)

JOB_SOURCE_COLUMNS: tuple[str, ...] = (
    "job_id",
    "posting_year",
    "country",
    "city",
    "region",
    "company_name",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "salary",
    "ai_intensity",
    "automation_risk",
    "reskilling_required",
    "ai_mentioned",
    "ai_skills",
    "displacement_risk",
)


def text_schema(columns: Sequence[str]) -> T.StructType:
    """An all-string, all-nullable schema for a headed text file."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_tokens: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Read headed CSV files with every column as text.

    Doubled quotes inside quoted fields are unescaped (``escape='"'``). Tokens
    listed in ``null_tokens`` are not turned into nulls here; cleaning does
    that, so the raw text stays available for profiling.
    """
    reader = spark.read.schema(text_schema(columns)).option("header", True).option("escape", '"').option("sep", sep)
    reader = reader.option("mode", "PERMISSIVE").option("enforceSchema", False)
    return reader.csv(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``source_dir`` as ``name.parquet`` or ``name``."""
    base = source_dir.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


def as_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` columns as they are and ``columns`` as text, in that order."""
    return df.select(*[F.col(c) for c in keep], *[F.col(c).cast("string").alias(c) for c in columns])


def read_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw booking lines: the ingest columns typed, every source column as text."""
    df = read_table(spark, source_dir, "flight_bookings")
    return as_text(df, FLIGHT_SOURCE_COLUMNS, keep=FLIGHT_INGEST_COLUMNS)


def read_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return as_text(read_table(spark, source_dir, "customer_records"), CUSTOMER_SOURCE_COLUMNS)


def read_job_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return as_text(read_table(spark, source_dir, "job_postings"), JOB_SOURCE_COLUMNS)


def read_load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_runs").select("run_id", "source_file", "requested_at")


def read_dashboard_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dashboard_slices").select(
        "slice_id", "airline_names", "destination_codes", "month_from", "month_to", "slice_year"
    )


def read_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries of export files, each with its whole text in ``content``."""
    return read_table(spark, source_dir, "export_files").select("delivery_id", "source_file", "received_at", "content")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# How line breaks, and the backslash that marks them, are written in audit files.
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _escape(text: Column) -> Column:
    for character, written in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    for character, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def write_audit_csv(df: DataFrame, path: str, null_text: str = "NaN") -> None:
    """Write a new headed CSV folder for human review: instants as ``yyyy-MM-dd HH:mm:ss``, nulls as ``null_text``.

    Line breaks are written as ``\\n`` and ``\\r`` and backslashes as ``\\b``, so
    every row is one line and large files can still be read by many tasks.
    """
    escaped = {f.name: _escape(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    (
        df.withColumns(escaped).write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", null_text)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_audit_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an audit folder back as text, with the null marker as written and line breaks restored."""
    written = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000never\u0000")
        .csv(path)
    )
    return written.select(*[_unescape(F.col(c)).alias(c) for c in columns])


__all__ = [
    "CUSTOMER_SOURCE_COLUMNS",
    "FLIGHT_INGEST_COLUMNS",
    "FLIGHT_SOURCE_COLUMNS",
    "JOB_SOURCE_COLUMNS",
    "NULL_TOKENS",
    "as_text",
    "read_audit_csv",
    "read_csv_text",
    "read_customer_records",
    "read_dashboard_slices",
    "read_export_files",
    "read_flight_bookings",
    "read_job_postings",
    "read_load_runs",
    "read_table",
    "text_schema",
    "write_audit_csv",
    "write_table",
]
