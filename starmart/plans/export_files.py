"""Flight loads that start from delivered CSV export files.

A partner agency delivers a file, and may deliver it again with corrections.
Three jobs read such deliveries (delivery_id, source_file, received_at, content):

* :func:`load_export_files` builds the flight star from the latest delivery of
  every file; records with more fields than their header are set aside.
* :func:`load_strictly` keeps a store of facts up to date, delivery by
  delivery, and refuses a delivery whole when one of its prices is unreadable.
* :func:`delivery_changes` shows what each corrected delivery changes.

The strict store is append-only. Each delivery's facts are a version of their
own; a log says which deliveries were loaded and where their facts lie. Adding to
the log is one small write, and it alone makes versions visible: facts without
a log entry do not exist for readers. A stopped load therefore leaves nothing
behind that counts, and no fact is ever rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import is_plain_decimal, null_if_missing
from starmart.plans.flight_cleaning import LINE_KEY, null_missing, standardise
from starmart.plans.flight_warehouse import FlightWarehouse, load_star
from starmart.sources.delivered_csv import read_records, value_of
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS
from starmart.sources.workspace import is_committed, new_attempt, read_if_present

PRICES = ("ticket_price", "ticket_price_usd_est")
LOADED, REFUSED = "LOADED", "REFUSED"
LOG_SCHEMA = (
    "delivery_id bigint, source_file string, received_at timestamp_ntz, status string, records bigint, "
    "bad_records bigint, facts string"
)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The last delivery of every source file, by received_at and delivery_id."""
    last = deliveries.groupBy("source_file").agg(F.max(F.struct("received_at", "delivery_id"))["delivery_id"].alias("delivery_id"))
    return deliveries.join(last.select("delivery_id"), "delivery_id", "left_semi")


def booking_lines(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records as raw booking lines: line key, received_at, ``keep`` columns, and every source column by its name."""
    values = [value_of(name).alias(name) for name in FLIGHT_SOURCE_COLUMNS]
    return records.select(*LINE_KEY, "received_at", *keep, *values)


def load_export_files(spark: SparkSession, deliveries: DataFrame, folder: str) -> FlightWarehouse:
    """The flight star of the latest deliveries, loaded into ``folder`` unless it is there already.

    The files are parsed once, into a staged table from which the load starts.
    Records with too many fields go to the table ``set_aside`` of the warehouse,
    with file, line number and fields.
    """
    if not is_committed(spark, folder):
        staged = f"{new_attempt(folder)}/records"
        read_records(latest_deliveries(deliveries)).write.parquet(staged)
        records = spark.read.parquet(staged)
        set_aside = records.where("surplus").select(*LINE_KEY, "names", "fields")
        load_star(spark, booking_lines(records.where("not surplus")), folder, {"set_aside": set_aside})
    return FlightWarehouse(spark, folder)


def is_bad_record() -> F.Column:
    """True for records with a surplus field or with a price that is present but not a plain decimal number."""
    bad = F.col("surplus")
    for name in PRICES:
        price = null_if_missing(value_of(name))
        bad = bad | F.coalesce(~is_plain_decimal(price), F.lit(False))
    return bad


@dataclass(frozen=True)
class StrictStore:
    """Facts of delivered files in ``folder``: a log of deliveries, and the facts of those that were loaded."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        """One row for each delivery taken so far; ``current`` marks the latest loaded one of each file."""
        log = read_if_present(self.spark, f"{self.folder}/log/*", LOG_SCHEMA)
        loaded = F.when(F.col("status") == LOADED, F.struct("received_at", "delivery_id"))
        latest = F.max(loaded).over(Window.partitionBy("source_file"))
        return log.withColumn("current", F.coalesce(loaded == latest, F.lit(False)))

    def facts(self) -> DataFrame:
        """The cleaned records of every file's current delivery. Ages stay as delivered; no median fills them."""
        current = self.log().where("current")
        parts = [row["facts"] for row in current.select("facts").distinct().collect()]
        if not parts:
            return standardise(self.spark.createDataFrame([], _line_schema())).withColumn("delivery_id", F.lit(0).cast("long"))
        return self.spark.read.parquet(*parts).join(current.select("delivery_id"), "delivery_id", "left_semi")


def _line_schema() -> str:
    texts = ", ".join(f"{name} string" for name in FLIGHT_SOURCE_COLUMNS)
    return f"source_file string, line_no bigint, received_at timestamp_ntz, {texts}"


def load_strictly(spark: SparkSession, deliveries: DataFrame, folder: str) -> StrictStore:
    """Take every delivery that the store in ``folder`` has not seen yet; a rerun without new ones changes nothing.

    A delivery with a bad record is refused and adds no fact. Any other
    replaces the facts of earlier deliveries of its file.
    """
    store = StrictStore(spark, folder)
    pending = deliveries.join(store.log().select("delivery_id"), "delivery_id", "left_anti")
    if pending.isEmpty():
        return store
    attempt = new_attempt(folder)
    read_records(pending).withColumn("bad", is_bad_record()).write.parquet(f"{attempt}/records")
    records = spark.read.parquet(f"{attempt}/records")
    counts = records.groupBy("delivery_id").agg(F.count("*").alias("records"), F.count_if("bad").alias("bad_records"))
    # A file without records counts too: it is loaded and leaves its file without facts.
    verdicts = (
        pending.select("delivery_id", "source_file", "received_at")
        .join(counts, "delivery_id", "left")
        .withColumn("status", F.when(F.col("bad_records") > 0, REFUSED).otherwise(LOADED))
        .fillna(0, ["records", "bad_records"])
        .withColumn("facts", F.lit(f"{attempt}/facts"))
    )
    refused = records.where("bad").select("delivery_id").distinct()
    lines = booking_lines(records.join(refused, "delivery_id", "left_anti"), keep=("delivery_id",))
    standardise(null_missing(lines), keep=("delivery_id",)).write.parquet(f"{attempt}/facts")
    columns = [part.split()[0] for part in LOG_SCHEMA.split(", ")]
    verdicts.select(*columns).coalesce(1).write.parquet(f"{folder}/log/{attempt.rsplit('/', 1)[1]}")
    return store


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """Every value that a delivery changes against the one before it of the same file, as delivered.

    Records correspond by line number and values by column name. A record that
    has a surplus field in one of the two deliveries is not compared.
    """
    in_order = Window.partitionBy("source_file").orderBy("received_at", "delivery_id")
    pairs = deliveries.select("delivery_id", F.lag("delivery_id").over(in_order).alias("before")).where("before is not null")
    texts = deliveries.select("delivery_id", "source_file", "content")
    new = read_records(texts.join(pairs.select("delivery_id"), "delivery_id", "left_semi"))
    old = read_records(texts.withColumnRenamed("delivery_id", "before").join(pairs, "before"))

    def side(records: DataFrame, name: str) -> DataFrame:
        return records.select("delivery_id", "source_file", "line_no", F.struct("names", "fields", "surplus").alias(name))

    both = side(new, "new").join(side(old, "old"), ["delivery_id", "source_file", "line_no"], "full")
    both = both.where(~F.coalesce("new.surplus", F.lit(False)) & ~F.coalesce("old.surplus", F.lit(False)))
    none = F.array().cast("array<string>")
    names = F.array_distinct(F.concat(F.coalesce("new.names", none), F.coalesce("old.names", none)))
    values = F.transform(
        names,
        lambda name: F.struct(
            name.alias("column_name"),
            value_of(name, "old.names", "old.fields").alias("old_value"),
            value_of(name, "new.names", "new.fields").alias("new_value"),
        ),
    )
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return both.select("delivery_id", "source_file", "line_no", F.inline(changed))
