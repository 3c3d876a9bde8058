"""The flight star schema: six dimensions and one fact table, loaded in one job.

Load order, each step reading what the previous one wrote:

1. Clean the raw lines and write them once as ``clean_flights``, range
   partitioned and sorted by (source_file, line_no). This is the only full
   shuffle of the booking data; it also lays the rows out in fact-key order.
2. Build each dimension with one grouped aggregate over the cleaned table,
   number its members densely (see :mod:`starmart.operators.keys`) and write
   it. Check that natural keys are unique and keys dense.
3. Read the cleaned table with each row's file position, which gives
   ``fact_key`` without another shuffle; resolve the three time keys by hour
   (see :func:`hour_keys`) and the other six with broadcast lookups for small
   dimensions or split shuffle joins for big ones; write ``fact_flights``.
4. Note which keys of the time dimension belong to each hour; since keys
   follow the instants, each hour is one range, and reports by month, year or
   hour need no join with the whole dimension.
5. Check that no non-null fact key dangles, then write the commit marker with
   the row count of each table.

A folder holds one load of one input (named by a fingerprint of the input
files). Readers only use committed folders, so a rerun of a finished load
changes nothing and a load that stopped half way is redone from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import format_time_of_day
from starmart.operators.concurrent import run_side_by_side
from starmart.operators.dimensions import Dimension, build_dimension, members
from starmart.operators.joins import attach_key, broadcast_row_limit
from starmart.operators.keys import number_rows, read_with_position
from starmart.operators.partitions import COMPILED_METHODS, session_settings, shuffles_sized_for
from starmart.operators.quality import check_dimension, dense_key_violations
from starmart.plans.flight_cleaning import (
    CLEAN_FLIGHT_COLUMNS,
    LINE_KEY,
    fill_age,
    median_age,
    parse_profile,
    standardise_with_marks,
    first_copy_per_line,
    null_missing,
)
from starmart.sources.tables import read_flight_bookings
from starmart.sources.warehouse import register_tables
from starmart.sources.workspace import (
    commit,
    committed_location,
    input_fingerprint,
    table_root,
    is_committed,
    new_attempt,
    read_commit,
    work_root,
)

DIMENSION_TABLES = ("dim_airport", "dim_airline", "dim_passenger", "dim_channel", "dim_cabin", "dim_time")
DATABASE = "flight_warehouse"
WAREHOUSE_TABLES = (*DIMENSION_TABLES, "fact_flights")

# Typed warehouse tables (declared lengths are checked by check_column_lengths).
TABLE_SCHEMAS: dict[str, str] = {
    "dim_airport": "airport_key bigint, airport_code string",
    "dim_airline": "airline_key bigint, airline_code string, airline_name string",
    "dim_passenger": "passenger_key bigint, passenger_id string, gender string, age int, nationality string",
    "dim_channel": "channel_key bigint, sales_channel string, payment_method string",
    "dim_cabin": "cabin_key bigint, cabin_class string, aircraft_type string, seat string",
    "dim_time": (
        "time_key bigint, instant timestamp_ntz, date date, year int, quarter int, month int, day int, "
        "time_of_day string"
    ),
    "fact_flights": (
        "fact_key bigint, airline_key bigint, passenger_key bigint, cabin_key bigint, channel_key bigint, "
        "origin_key bigint, destination_key bigint, departure_key bigint, arrival_key bigint, booking_key bigint, "
        "flight_number string, status string, ticket_price_usd_est double, duration_min double, delay_min double, "
        "bags_total int, bags_checked int"
    ),
}

FACT_COLUMNS: tuple[str, ...] = (
    "fact_key",
    "airline_key",
    "passenger_key",
    "cabin_key",
    "channel_key",
    "origin_key",
    "destination_key",
    "departure_key",
    "arrival_key",
    "booking_key",
    "flight_number",
    "status",
    "ticket_price_usd_est",
    "duration_min",
    "delay_min",
    "bags_total",
    "bags_checked",
)

# Fact key column -> (dimension table, dimension key); the role of each fact key.
FACT_KEY_ROLES: dict[str, tuple[str, str, str]] = {
    "airline": ("airline_key", "dim_airline", "airline_key"),
    "passenger": ("passenger_key", "dim_passenger", "passenger_key"),
    "cabin": ("cabin_key", "dim_cabin", "cabin_key"),
    "channel": ("channel_key", "dim_channel", "channel_key"),
    "origin": ("origin_key", "dim_airport", "airport_key"),
    "destination": ("destination_key", "dim_airport", "airport_key"),
    "departure": ("departure_key", "dim_time", "time_key"),
    "arrival": ("arrival_key", "dim_time", "time_key"),
    "booking": ("booking_key", "dim_time", "time_key"),
}

PARSE_MARKS = ("_present", "_failed")
SUMMARY_COLUMNS = ("table_name", "row_count")


@dataclass
class FlightWarehouse:
    """A committed flight warehouse: ``folder`` holds the commit marker, ``location`` the tables."""

    spark: SparkSession
    folder: str

    @cached_property
    def location(self) -> str:
        """The attempt folder the commit marker names (read once)."""
        return committed_location(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        stored = self.spark.read.parquet(f"{self.location}/{name}")
        return stored.select(*FACT_COLUMNS) if name == "fact_flights" else stored

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_flights")

    def fact_with_gender(self) -> DataFrame:
        """The facts, each with the gender that the passenger dimension gives for its passenger."""
        return self.spark.read.parquet(f"{self.location}/fact_flights")

    def dim(self, name: str) -> DataFrame:
        return self.table(f"dim_{name}")

    def clean(self) -> DataFrame:
        """The cleaned booking rows the star was built from."""
        return fill_age(self.table("clean_flights").drop(*PARSE_MARKS), self._median_age)

    @cached_property
    def _median_age(self) -> float | None:
        return self.table("median_age").first()["median_age"]

    def parse_failures(self) -> DataFrame:
        """Per parsed column: values present as text and values that failed to parse, counted while cleaning."""
        return self.table("parse_failures")

    @cached_property
    def _hours(self) -> tuple[int, DataFrame]:
        """Keys in a block, and the key ranges of all hours, to be broadcast if they are few enough."""
        table = self.table("time_ranges")
        first = table.select("block_keys", "hours").first()
        names = {"block": "_block", "low": "_low", "high": "_high"}
        ranges = table.drop("block_keys", "hours").withColumnsRenamed(names)
        if first is None:
            return 1, ranges
        # An hour has one row for each block it reaches into, at most twice as many rows as there are hours.
        return first["block_keys"], F.broadcast(ranges) if 2 * first["hours"] <= broadcast_row_limit(table) else ranges

    def with_departure(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """``facts`` with the year, month and hour of their departure.

        Facts are matched with the key range of an hour instead of with single
        instants. With ``how`` "left", facts without a departure stay.
        """
        block_keys, ranges = self._hours
        key = F.col("departure_key")
        inside = (F.floor(key / block_keys) == F.col("_block")) & key.between(F.col("_low"), F.col("_high"))
        return facts.join(ranges, inside, how).drop("_block", "_low", "_high")

    def summary(self) -> DataFrame:
        return read_commit(self.spark, self.folder).select(*SUMMARY_COLUMNS)


def _time_parts() -> tuple:
    return (
        F.to_date("instant").alias("date"),
        F.year("instant").alias("year"),
        F.quarter("instant").alias("quarter"),
        F.month("instant").alias("month"),
        F.dayofmonth("instant").alias("day"),
        format_time_of_day("instant").alias("time_of_day"),
    )


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension's members are read off cleaned booking rows."""

    name: str
    key: str
    natural: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    def source_rows(self, clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Natural key and attribute columns (plus ``carry`` columns) of every member occurrence."""
        c = F.col
        keep = [c(x) for x in carry]
        if self.name == "dim_airport":
            codes = F.explode(F.array(c("origin_airport"), c("destination_airport"))).alias("airport_code")
            return clean.select(*keep, codes)
        if self.name == "dim_time":
            instants = F.array(c("departure_datetime"), c("arrival_datetime"), c("booking_datetime"))
            return clean.select(*keep, F.explode(instants).alias("instant"))
        if self.name == "dim_passenger":
            return clean.select(
                *keep,
                "passenger_id",
                c("passenger_gender").alias("gender"),
                c("passenger_age").alias("age"),
                c("passenger_nationality").alias("nationality"),
            )
        return clean.select(*keep, *self.natural, *self.attributes)

    def extra(self) -> tuple:
        return _time_parts() if self.name == "dim_time" else ()


DIMENSION_SPECS: tuple[DimensionSpec, ...] = (
    DimensionSpec("dim_airport", "airport_key", ("airport_code",)),
    DimensionSpec("dim_airline", "airline_key", ("airline_code",), ("airline_name",)),
    DimensionSpec("dim_passenger", "passenger_key", ("passenger_id",), ("gender", "age", "nationality")),
    DimensionSpec("dim_channel", "channel_key", ("sales_channel", "payment_method")),
    DimensionSpec("dim_cabin", "cabin_key", ("cabin_class", "aircraft_type", "seat")),
    DimensionSpec("dim_time", "time_key", ("instant",)),
)

# (dimension, [(cleaned column, dimension column)], fact key column): the nine key lookups.
FACT_LOOKUPS: tuple[tuple[str, tuple[tuple[str, str], ...], str], ...] = (
    ("dim_airline", (("airline_code", "airline_code"),), "airline_key"),
    ("dim_passenger", (("passenger_id", "passenger_id"),), "passenger_key"),
    ("dim_cabin", (("cabin_class", "cabin_class"), ("aircraft_type", "aircraft_type"), ("seat", "seat")), "cabin_key"),
    ("dim_channel", (("sales_channel", "sales_channel"), ("payment_method", "payment_method")), "channel_key"),
    ("dim_airport", (("origin_airport", "airport_code"),), "origin_key"),
    ("dim_airport", (("destination_airport", "airport_code"),), "destination_key"),
    ("dim_time", (("departure_datetime", "instant"),), "departure_key"),
    ("dim_time", (("arrival_datetime", "instant"),), "arrival_key"),
    ("dim_time", (("booking_datetime", "instant"),), "booking_key"),
)

# Dimension columns that the stored facts carry: reports by gender then need no lookup in the largest dimension.
CARRIED: dict[str, tuple[str, ...]] = {"dim_passenger": ("gender",)}


def dimension_members(
    clean: DataFrame, total: int, stage: str, publish: Callable[[Dimension], DataFrame] | None = None
) -> dict[str, tuple[Dimension, DataFrame | None]]:
    """The six dimensions of the star, keyed and staged under ``stage``, built side by side.

    With ``publish``, each dimension is written and checked by the same
    thread right after it is built, so a slow dimension does not hold back
    the others' writes.
    """

    def build(spec: DimensionSpec) -> Callable[[], tuple[Dimension, DataFrame | None]]:
        def run() -> tuple[Dimension, DataFrame | None]:
            rows = members(spec.source_rows(clean), list(spec.natural), list(spec.attributes))
            dim = build_dimension(spec.name, rows, spec.natural, spec.key, f"{stage}/{spec.name}", total, spec.extra())
            return dim, (publish(dim) if publish else None)

        return run

    return run_side_by_side({spec.name: build(spec) for spec in DIMENSION_SPECS})


def shape_dimension(name: str, table: DataFrame) -> DataFrame:
    """Cast a keyed dimension to its declared warehouse schema."""
    if name == "dim_passenger":
        table = table.withColumn("age", F.floor("age").try_cast("int"))
    cols = [part.strip().split(" ")[0] for part in TABLE_SCHEMAS[name].split(",")]
    return table.select(*cols)


def time_ranges(times: DataFrame, stage: str) -> DataFrame:
    """The key range of every hour in the time dimension, one row for each block of keys it reaches into.

    Blocks hold as many keys as an hour does on average, so that looking up a
    key's block leaves few ranges to compare with.
    """
    hour = F.substring("time_of_day", 1, 2).cast("int").alias("hour")
    hours = times.groupBy("date", "year", "month", hour).agg(F.min("time_key").alias("low"), F.max("time_key").alias("high"))
    hours.write.parquet(stage)
    staged = times.sparkSession.read.parquet(stage)
    size = staged.agg(F.count("*").alias("hours"), F.max("high").alias("keys")).first()
    block_keys = max(1, (size["keys"] or 0) // max(1, size["hours"]))
    blocks = F.sequence(F.floor(F.col("low") / block_keys), F.floor(F.col("high") / block_keys))
    return staged.select(
        F.explode(blocks).alias("block"),
        "low",
        "high",
        "year",
        "month",
        "hour",
        F.lit(block_keys).cast("long").alias("block_keys"),
        F.lit(size["hours"]).cast("long").alias("hours"),
    )


def _seconds(instant: Column | str) -> Column:
    """Seconds since 1970 of a wall-clock instant, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), instant)


def hour_keys(times: DataFrame) -> DataFrame:
    """The keys of a time dimension whose keys follow the instants, one row per hour.

    For each minute of the hour it holds the first key and a bit for every
    second that occurs: the key of an instant is the first key plus the number
    of bits before its own. The table grows with the hours covered, not with
    the number of instants.
    """
    second = _seconds("instant")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(second, F.lit(60)).cast("int"))
    minutes = times.groupBy(F.floor(second / 3600).alias("hour"), F.floor(F.pmod(second, F.lit(3600)) / 60).alias("minute")).agg(
        F.min("time_key").alias("first"), F.bit_or(bit).alias("seconds")
    )
    found = F.map_from_entries(F.collect_list(F.struct("minute", F.struct("first", "seconds"))))
    slots = F.sequence(F.lit(0), F.lit(59))
    return minutes.groupBy("hour").agg(found.alias("found")).select(
        "hour", F.transform(slots, lambda minute: F.try_element_at("found", minute.cast("long"))).alias("minutes")
    )


def attach_instants(facts: DataFrame, hours: DataFrame, n_hours: int) -> DataFrame:
    """Resolve the time keys of cleaned rows with :func:`hour_keys`: no instant is shuffled while the hours fit a broadcast."""
    # A row of an hour is as large as some sixteen rows of an ordinary lookup.
    few = 16 * n_hours <= broadcast_row_limit(facts)
    for dim_name, pairs, out in FACT_LOOKUPS:
        if dim_name != "dim_time":
            continue
        second = _seconds(pairs[0][0])
        lookup = hours.select(F.col("hour").alias("_hour"), F.col("minutes").alias("_minutes"))
        facts = facts.join(F.broadcast(lookup) if few else lookup, F.floor(second / 3600) == F.col("_hour"), "left")
        minute = F.get("_minutes", F.floor(F.pmod(second, F.lit(3600)) / 60).cast("int"))
        bit = F.pmod(second, F.lit(60)).cast("int")
        earlier = F.bit_count(minute["seconds"].bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit) - 1))
        key = F.when(F.getbit(minute["seconds"], bit) == 1, minute["first"] + earlier)
        facts = facts.withColumn(out, key).drop("_hour", "_minutes")
    return facts


def attach_keys(facts: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int], hot: dict[str, DataFrame]) -> DataFrame:
    """Resolve the keys of ``dims`` for cleaned rows with a unique ``fact_key``.

    Dimensions under the broadcast limit are joined straight onto the wide
    rows (map side, no shuffle). A single larger dimension is joined onto them
    too, with the skew-split join. Several larger ones are each looked up that
    way on a narrow projection (fact_key and the natural key), and the narrow
    results are joined back on ``fact_key``; all of them share that join key,
    so the wide rows are shuffled once, not once per big lookup.
    """
    limit = broadcast_row_limit(facts)
    missing = [lookup for lookup in FACT_LOOKUPS if lookup[0] in dims]
    # Big lookups come last, when the rows that they shuffle hold keys instead of the texts of all other dimensions.
    missing.sort(key=lambda lookup: sizes[lookup[0]] > limit)
    alone = sum(sizes[dim_name] > limit for dim_name, _, _ in missing) == 1
    lines, big = facts, []
    for dim_name, pairs, out in missing:
        key = next(s.key for s in DIMENSION_SPECS if s.name == dim_name)
        also = CARRIED.get(dim_name, ())
        how = {"dim_rows": sizes[dim_name], "hot_values": hot.get(dim_name), "also": also, "row_key": "fact_key"}
        if sizes[dim_name] <= limit or alone:
            facts = attach_key(facts, dims[dim_name], list(pairs), key, out, **how)
        else:
            narrow = lines.select("fact_key", *[f for f, _ in pairs])
            looked_up = attach_key(narrow, dims[dim_name], list(pairs), key, out, **how)
            big.append(looked_up.select("fact_key", out, *also))
    for keys in big:
        facts = facts.join(keys, "fact_key", "left")
    return facts


def build_fact(
    clean_positioned: DataFrame, dims: dict[str, Dimension], loaded: dict[str, DataFrame], hours: DataFrame
) -> DataFrame:
    """Facts from cleaned rows (read with file positions), the written dimensions and the stored :func:`hour_keys`."""
    facts = number_rows(clean_positioned, list(LINE_KEY), "fact_key").table
    sizes = {name: d.rows for name, d in dims.items()}
    hot = {name: d.hot for name, d in dims.items()}
    facts = attach_keys(facts, {name: table for name, table in loaded.items() if name != "dim_time"}, sizes, hot)
    # Instants are as short as their keys. Looked up after the shuffle of a big lookup, they leave
    # each side of it with few enough steps for compiled code.
    facts = attach_instants(facts, hours, hours.count())
    return facts.select(*FACT_COLUMNS, *[c for columns in CARRIED.values() for c in columns])


def load_star(
    spark: SparkSession, raw: DataFrame, folder: str, beside: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Clean ``raw`` booking lines and write the seven warehouse tables under ``folder``.

    The tables go to a new attempt folder; the commit marker in ``folder``
    names it once every check passed. Returns the load summary (table_name,
    row_count). A committed folder is returned as it is, so a rerun on the
    same input leaves every table unchanged. Tables in ``beside`` are written
    next to the star, by name.
    """
    if is_committed(spark, folder):
        return read_commit(spark, folder).select(*SUMMARY_COLUMNS)
    with shuffles_sized_for(spark, raw.count()), session_settings(spark, COMPILED_METHODS):
        _write_star(spark, raw, folder, beside or {})
    return read_commit(spark, folder).select(*SUMMARY_COLUMNS)


def _write_star(spark: SparkSession, raw: DataFrame, folder: str, beside: Mapping[str, DataFrame]) -> None:
    """Write and check all tables of :func:`load_star` in a new attempt folder, then commit it."""
    attempt = new_attempt(folder)
    for name, table in beside.items():
        table.write.parquet(f"{attempt}/{name}")

    # One shuffle: range-partition the raw lines on (file, line), drop the
    # repeated copies inside each partition (the range partitioning already
    # clusters equal lines), clean, sort and write. The written files are
    # ordered slices of the line key, which later gives fact_key for free.
    ranged = first_copy_per_line(raw.repartitionByRange(*LINE_KEY))
    cleaned = standardise_with_marks(null_missing(ranged)).select(*CLEAN_FLIGHT_COLUMNS, *PARSE_MARKS)
    clean_path = f"{attempt}/clean_flights"
    cleaned.sortWithinPartitions(*LINE_KEY).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    # Missing ages are filled when the rows are read: their median is known only now.
    median = median_age(clean)
    spark.createDataFrame([(median,)], "median_age double").coalesce(1).write.parquet(f"{attempt}/median_age")
    parse_profile(clean).write.parquet(f"{attempt}/parse_failures")
    total = clean.count()

    def publish(dim: Dimension) -> DataFrame:
        shape_dimension(dim.name, dim.table).write.mode("overwrite").parquet(f"{attempt}/{dim.name}")
        written = spark.read.parquet(f"{attempt}/{dim.name}")
        check_dimension(written, dim.name, dim.key, list(dim.natural))
        return written

    built = dimension_members(fill_age(clean, median), total, f"{attempt}/_stage", publish)
    dims = {name: b[0] for name, b in built.items()}
    loaded = {name: b[1] for name, b in built.items()}
    counts: dict[str, int] = {name: dim.rows for name, dim in dims.items()}

    time_ranges(loaded["dim_time"], f"{attempt}/_stage/hours").write.parquet(f"{attempt}/time_ranges")

    positioned = read_with_position(spark, clean_path, clean.schema)
    hour_keys(loaded["dim_time"]).write.parquet(f"{attempt}/_stage/hour_keys")
    fact = build_fact(positioned, dims, loaded, spark.read.parquet(f"{attempt}/_stage/hour_keys"))
    fact_path = f"{attempt}/fact_flights"
    fact.write.mode("overwrite").parquet(fact_path)
    written = spark.read.parquet(fact_path)

    dangling = dense_key_violations(written, counts, FACT_KEY_ROLES)
    if dangling:
        raise ValueError(f"fact_flights has keys naming no dimension row: {dangling}; load not committed")
    counts["fact_flights"] = written.count()
    if counts["fact_flights"] != total:
        raise ValueError(f"fact_flights has {counts['fact_flights']} rows for {total} cleaned rows; load not committed")

    summary = spark.createDataFrame([(n, int(counts[n])) for n in WAREHOUSE_TABLES], "table_name string, row_count bigint")
    commit(spark, folder, summary, attempt)


def warehouse_folder(spark: SparkSession, raw: DataFrame) -> str:
    """The folder holding the warehouse built from ``raw``'s input files."""
    files = raw.inputFiles()
    return f"{work_root(spark)}/flight_warehouse/{input_fingerprint(spark, table_root(files))}"


def flight_star(spark: SparkSession, source_dir: str) -> FlightWarehouse:
    """The committed warehouse built from ``source_dir``'s booking lines, loading it first if needed."""
    raw = read_flight_bookings(spark, source_dir)
    folder = warehouse_folder(spark, raw)
    load_star(spark, raw, folder)
    return FlightWarehouse(spark, folder)


def load_flight_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole flight ETL over ``source_dir``: returns one row per warehouse table with its row count.

    Afterwards the database ``flight_warehouse`` shows the seven tables of this load.
    """
    raw = read_flight_bookings(spark, source_dir)
    folder = warehouse_folder(spark, raw)
    summary = load_star(spark, raw, folder)
    register_tables(spark, committed_location(spark, folder), DATABASE, TABLE_SCHEMAS)
    return summary
