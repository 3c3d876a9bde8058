"""Streaming jobs over booking export files as they land in a folder.

Each export file is one Parquet file (or folder) in a landing folder; Spark's
file source picks up new files in arrival order, ``max_files`` per
micro-batch. Every job keeps its progress in a checkpoint folder, so a
restarted job resumes after the last committed micro-batch.

Repeated lines (same file and line number) are exact copies. Three ways of
counting them once are used:

* the ingest job checks each micro-batch against the lines already in its
  sink (only the sink partitions the batch touches are read), so a replayed
  batch or a re-delivered file adds nothing, whatever the arrival order;
* the monthly job keeps the lines it has counted as tables in its checkpoint
  folder, and looks there only for export files that an earlier micro-batch
  brought too, so files may arrive in any order and more than once;
* the late-line job remembers the key of every late line, in disk-backed state
  that never expires.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import to_money
from starmart.operators.partitions import COMPILED_METHODS, PARTITIONS_CONF, session_settings
from starmart.plans.flight_cleaning import LINE_KEY, null_missing, standardise
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in FLIGHT_SOURCE_COLUMNS],
    ]
)
LATE_AFTER = "INTERVAL 7 DAYS"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Small states then take little space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Where a sink of snapshots records those written in full.
FINISHED = "_finished"
FINISHED_SCHEMA = "epoch bigint, attempt string"
INGEST_COLUMNS = ("source_file", "line_no", "received_at", "departure_datetime", "status", "ticket_price_usd_est")


@dataclass
class StreamRun:
    """Where a streaming job reads, writes and keeps its progress."""

    landing: str
    sink: str
    checkpoint: str
    max_files: int = 1


def booking_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Raw booking lines from the files in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def cleaned_stream(lines: DataFrame) -> DataFrame:
    """Lines cleaned as in batch, except that a missing age stays null (a stream has no global median)."""
    return standardise(null_missing(lines))


def unique_lines(lines: DataFrame) -> DataFrame:
    """One copy of every line, however late or out of order its file arrives."""
    return lines.dropDuplicates(list(LINE_KEY))


def few_state_stores(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside spread their state over as many partitions as tasks can run at once, or fewer if the session says so.

    Every micro-batch opens and commits the state of each partition, however little it holds.
    """
    partitions = min(int(spark.conf.get(PARTITIONS_CONF)), spark.sparkContext.defaultParallelism)
    return session_settings(spark, COMPILED_METHODS | {PARTITIONS_CONF: str(partitions)})


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run_until_done(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------- ingest


def _existing_lines(spark: SparkSession, sink: str, dates: list) -> DataFrame | None:
    try:
        stored = spark.read.parquet(sink)
    except AnalysisException:
        return None
    return stored.where(F.col("received_date").isin(dates)).select(*LINE_KEY)


def ingest_batch(batch: DataFrame, sink: str) -> None:
    """Append the batch's lines that the sink does not hold yet, one copy each.

    The sink is partitioned by arrival date; copies of a line share their
    file's arrival time, so only the partitions of the batch's arrival dates
    are read for the check. The dates of one micro-batch are few (bounded by
    its file count), so they are collected to prune the read.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates().withColumn("received_date", F.to_date("received_at"))
    dates = [r[0] for r in fresh.select("received_date").distinct().collect()]
    if not dates:
        return
    existing = _existing_lines(spark, sink, dates)
    if existing is not None:
        fresh = fresh.join(existing, list(LINE_KEY), "left_anti")
    cleaned = standardise(null_missing(fresh.drop("received_date"))).withColumn(
        "received_date", F.to_date("received_at")
    )
    cleaned.write.mode("append").partitionBy("received_date").parquet(sink)


def stream_flight_ingest(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Ingest every file now in the landing folder into the cleaned sink, exactly once per line.

    Runs until the files present at start are processed (``availableNow``),
    then returns the sink's contents: one row per distinct line.
    """
    query = (
        booking_stream(spark, run.landing, run.max_files)
        .writeStream.foreachBatch(lambda df, _epoch: ingest_batch(df, run.sink))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_until_done(query)
    return spark.read.parquet(run.sink).select(*INGEST_COLUMNS)


# ------------------------------------------------------------- monthly KPIs


TOTALS = ("flights", "total_delay", "_cents", "cancelled")


def measures(lines: DataFrame) -> DataFrame:
    """Of every line, what the monthly KPIs need, cleaned.

    Lines are cleaned before copies are dropped: Spark keeps the first of each
    line's numbers in a hash table, but would have to sort the lines to keep
    the first of its texts.
    """
    cancelled = F.coalesce(F.col("status") == "CANCELLED", F.lit(False)).alias("cancelled")
    return cleaned_stream(lines).select(*LINE_KEY, "departure_datetime", "delay_min", "ticket_price_usd_est", cancelled)


def monthly_totals(measured: DataFrame) -> DataFrame:
    """Flights, delay, exact revenue and cancellations per departure month."""
    return measured.where(F.col("departure_datetime").isNotNull()).groupBy(
        F.year("departure_datetime").alias("year"), F.month("departure_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("delay_min").alias("total_delay"),
        F.sum(to_money("ticket_price_usd_est")).alias("_cents"),
        F.count_if("cancelled").alias("cancelled"),
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Flights, delay, exact revenue and cancellations per departure month, copies counted once."""
    return monthly_totals(unique_lines(measures(lines)))


def _counted_before(spark: SparkSession, store: str, epoch: int) -> str | None:
    """Where the micro-batch before ``epoch`` left its tables; None for the first one."""
    if epoch == 0:
        return None
    finished = spark.read.schema("location string").parquet(f"{store}/{FINISHED}/epoch={epoch - 1}")
    return finished.agg(F.max("location")).first()[0]


def _lines_to_compare(batch: DataFrame, files: DataFrame) -> DataFrame | None:
    """The keys of lines counted earlier, from the micro-batches that brought an export file of ``batch``; None without any."""
    again = files.join(batch.select("source_file").distinct(), "source_file", "left_semi")
    places = [r[0] for r in again.select("location").distinct().collect()]
    return batch.sparkSession.read.parquet(*places).select(*LINE_KEY) if places else None


def count_batch(batch: DataFrame, store: str, epoch: int) -> DataFrame:
    """Count the measured lines of micro-batch ``epoch`` that no earlier one counted; returns the totals of all so far.

    Each micro-batch writes into a new folder of ``store`` the lines it counted
    first, the export files known so far with the places of their lines, and
    the running totals. The folder is then recorded as finished, and the next
    micro-batch goes on from there. A replay does not see the folders of its
    own micro-batch, so it counts the same lines again and adds nothing.
    """
    spark = batch.sparkSession
    before = _counted_before(spark, store, epoch)
    here = f"{store}/epoch={epoch}/attempt={uuid.uuid4().hex}"
    fresh = unique_lines(batch)
    files = spark.read.parquet(f"{before}/files") if before else None
    counted = _lines_to_compare(batch, files) if before else None
    if counted is not None:
        fresh = fresh.join(counted, list(LINE_KEY), "left_anti")
    fresh.write.parquet(f"{here}/lines")

    new = spark.read.parquet(f"{here}/lines")
    new_files = new.select("source_file").distinct().withColumn("location", F.lit(f"{here}/lines"))
    (files.unionByName(new_files) if before else new_files).write.parquet(f"{here}/files")
    totals = monthly_totals(new)
    if before:
        both = spark.read.parquet(f"{before}/totals").unionByName(totals)
        totals = both.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in TOTALS])
    totals.write.parquet(f"{here}/totals")
    finished = spark.createDataFrame([(here,)], "location string")
    finished.coalesce(1).write.mode("append").parquet(f"{store}/{FINISHED}/epoch={epoch}")
    return spark.read.parquet(f"{here}/totals")


def _write_snapshot(batch: DataFrame, sink: str, epoch: int) -> None:
    """Write the complete result of micro-batch ``epoch`` into its own new folder, then record that folder as finished.

    A replay of the micro-batch writes another folder.
    """
    attempt = uuid.uuid4().hex
    batch.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "flights",
        "total_delay",
        F.col("_cents").cast("double").alias("revenue"),
        "cancelled",
    ).write.parquet(f"{sink}/epoch={epoch}/attempt={attempt}")
    finished = batch.sparkSession.createDataFrame([(epoch, attempt)], FINISHED_SCHEMA)
    finished.coalesce(1).write.mode("append").parquet(f"{sink}/{FINISHED}")


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest finished snapshot; replays of one micro-batch are equal, so any finished one of them will do."""
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{sink}/{FINISHED}")
    epoch, attempt = finished.agg(F.max(F.struct("epoch", "attempt"))).first()[0]
    return spark.read.parquet(f"{sink}/epoch={epoch}/attempt={attempt}")


def stream_monthly_kpis(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Keep monthly KPIs current as files arrive; each micro-batch writes the full (small) result table anew.

    The running totals and the lines counted live in the checkpoint folder, so
    a restart continues the counts instead of starting over or counting twice.
    """
    store = f"{run.checkpoint}/counted"
    with session_settings(spark, COMPILED_METHODS):
        query = (
            measures(booking_stream(spark, run.landing, run.max_files))
            .writeStream.foreachBatch(lambda df, epoch: _write_snapshot(count_batch(df, store, epoch), run.sink, epoch))
            .option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run_until_done(query)
    return latest_snapshot(spark, run.sink)


# --------------------------------------------------------------- late lines


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines booked more than seven days before their file arrived, one copy each, with the delay in hours."""
    booked = F.col("booking_datetime")
    late = booked.isNotNull() & (booked < F.col("received_at") - F.expr(LATE_AFTER))
    seconds = F.timestamp_diff("SECOND", booked, F.col("received_at"))
    return unique_lines(cleaned_stream(lines).where(late)).select(
        "source_file", "line_no", "booking_datetime", "received_at", (seconds / F.lit(3600.0)).alias("lateness_hours")
    )


def stream_late_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append late lines to a Parquet sink (exactly once through the sink's commit log) and return them."""
    with disk_backed_state(spark), few_state_stores(spark):
        query = (
            late_lines(booking_stream(spark, run.landing, run.max_files))
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", run.sink)
            .option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run_until_done(query)
    return spark.read.parquet(run.sink)


# ------------------------------------------------------ hourly booking counts


def hourly_bookings(lines: DataFrame, allowance: str = "7 days") -> DataFrame:
    """Bookings per hour of the booking instant; an hour closes once the watermark passes it plus ``allowance``.

    Lines whose hour has already closed when they arrive are dropped by the
    watermark, as the lateness policy intends.
    """
    cleaned = cleaned_stream(lines).where(F.col("booking_datetime").isNotNull())
    booked = cleaned.withColumn("_booked", F.col("booking_datetime").cast("timestamp"))
    unique = booked.withWatermark("_booked", allowance).dropDuplicatesWithinWatermark(list(LINE_KEY))
    return unique.groupBy(F.window("_booked", "1 hour")).agg(F.count(F.lit(1)).alias("bookings")).select(
        F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
        "bookings",
    )


def stream_bookings_by_hour_watermarked(spark: SparkSession, run: StreamRun, allowance: str = "7 days") -> DataFrame:
    """Append each closed hour's booking count to a Parquet sink and return the hours closed so far."""
    with few_state_stores(spark):
        query = (
            hourly_bookings(booking_stream(spark, run.landing, run.max_files), allowance)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", run.sink)
            .option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run_until_done(query)
    return spark.read.parquet(run.sink)
