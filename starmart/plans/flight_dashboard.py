"""Dashboard aggregates under saved slicer choices.

A saved slice filters facts by airline names, destination codes, a month
range and a year; a null filter means "all". Evaluating every slice against
every fact would be a cross product of slices and facts. Instead:

1. Facts are aggregated once into a stored extract (see
   :func:`dashboard_extract`), and that into *cells*, one per (airline name,
   destination code, departure year, departure month), holding additive
   measures (count, delay sum, exact price cents, priced count, duration sum
   and count). The number of cells is bounded by the dimensions, not by the
   facts.
2. Each cell is written under every combination of "this value" or "any
   value" for its four attributes (16 variants), and each slice is exploded
   into the concrete values it accepts, or "any" where its filter is null.
3. One equi-join on the eight (is-any, value) columns pairs every slice with
   exactly the cells it selects. A null attribute of a cell never equals a
   concrete value, so it fails any non-null filter; an empty name list or a
   month range with from > to explodes to nothing and selects nothing.

Sums over the selected cells give every dashboard figure per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import to_money
from starmart.operators.aggregates import top_n_per_group
from starmart.operators.joins import broadcast_row_limit
from starmart.plans.flight_warehouse import FlightWarehouse
from starmart.sources.workspace import stored_table

ATTRS = (("a", "airline_name", "string"), ("d", "destination_code", "string"), ("y", "year", "int"), ("m", "month", "int"))
MATCH_COLS = [f"{p}_{s}" for p, _, _ in ATTRS for s in ("any", "val")]
MEASURES = ("flights", "delay", "_cents", "_priced", "_dur", "_durn")


EXTRACT_KEY = ("year", "month", "airline_name", "destination", "cabin_class", "gender")


def labelled_facts(wh: FlightWarehouse, *extra: str) -> DataFrame:
    """Facts with airline name, destination code and departure (year, month); null where a key is null."""
    airlines = wh.dim("airline").select("airline_key", "airline_name")
    airports = wh.dim("airport").select(F.col("airport_key").alias("destination_key"), F.col("airport_code").alias("destination_code"))
    facts = wh.fact.select("airline_key", "destination_key", "departure_key", *extra)
    return wh.with_departure(facts, "left").join(airlines, "airline_key", "left").join(airports, "destination_key", "left")


def dashboard_extract(wh: FlightWarehouse) -> DataFrame:
    """Additive figures for every combination of departure month, airline name, destination, cabin class and gender.

    Any dashboard figure under any choice of slicers is a sum, or a quotient of
    sums, over rows of this table; its size depends on the dimensions, not on the
    number of facts. The facts carry their passenger's gender, so each task adds
    them up without their passengers and keeps no more rows than the extract has.
    """
    airlines = wh.dim("airline").select("airline_key", "airline_name")
    cabins = wh.dim("cabin").select("cabin_key", "cabin_class")
    airports = wh.dim("airport").select(F.col("airport_key").alias("destination_key"), F.col("airport_code").alias("destination"))
    labelled = wh.with_departure(wh.fact_with_gender(), "left")
    for names, key in ((airlines, "airline_key"), (airports, "destination_key"), (cabins, "cabin_key")):
        few = names.count() <= broadcast_row_limit(names)
        labelled = labelled.join(F.broadcast(names) if few else names, key, "left")
    sums = labelled.groupBy(*EXTRACT_KEY).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("delay_min").alias("delay_min"),
        F.sum("duration_min").alias("duration_min"),
        F.sum(to_money("ticket_price_usd_est")).alias("_cents"),
        F.count("ticket_price_usd_est").alias("priced_flights"),
    )
    return sums.select(
        *EXTRACT_KEY, "flights", "delay_min", "duration_min", F.col("_cents").cast("double").alias("revenue"), "priced_flights"
    )


def stored_extract(wh: FlightWarehouse) -> DataFrame:
    """The dashboard extract of a warehouse, written beside its tables on first use."""
    return stored_table(wh.spark, f"{wh.location}/dashboard_extract", "dashboard_extract", lambda: dashboard_extract(wh))


def slice_cells(wh: FlightWarehouse) -> DataFrame:
    """Additive measures per (airline name, destination code, year, month) cell, added up from the stored extract."""
    cells = stored_extract(wh).withColumnRenamed("destination", "destination_code")
    return cells.groupBy("airline_name", "destination_code", "year", "month").agg(
        F.sum("flights").alias("flights"),
        F.sum("delay_min").alias("delay"),
        F.sum(to_money("revenue")).alias("_cents"),
        F.sum("priced_flights").alias("_priced"),
        F.sum("duration_min").alias("_dur"),
        F.sum("flights").alias("_durn"),
    )


def _cell_variants(cells: DataFrame) -> DataFrame:
    variants = []
    for mask in range(16):
        fields = []
        for bit, (p, col, typ) in enumerate(ATTRS):
            any_ = bool(mask >> bit & 1)
            blank = F.lit("") if typ == "string" else F.lit(0)
            fields += [F.lit(any_).alias(f"{p}_any"), (blank if any_ else F.col(col)).cast(typ).alias(f"{p}_val")]
        variants.append(F.struct(*fields))
    return cells.select("*", F.explode(F.array(*variants)).alias("_v")).select("*", *[F.col(f"_v.{c}").alias(c) for c in MATCH_COLS]).drop("_v")


def _slice_values(slices: DataFrame) -> DataFrame:
    """Each slice exploded into the (is-any, value) tuples it accepts."""

    def any_of(typ):
        return F.array(F.struct(F.lit(True).alias("any"), (F.lit("") if typ == "string" else F.lit(0)).cast(typ).alias("val")))

    def values(arr, typ):
        return F.transform(F.array_distinct(arr), lambda x: F.struct(F.lit(False).alias("any"), x.cast(typ).alias("val")))

    lo = F.greatest(F.coalesce("month_from", F.lit(1)), F.lit(1))
    hi = F.least(F.coalesce("month_to", F.lit(12)), F.lit(12))
    months = F.when(F.col("month_from").isNull() & F.col("month_to").isNull(), any_of("int")).when(
        lo <= hi, values(F.sequence(lo, hi), "int")
    ).otherwise(F.array().cast("array<struct<any:boolean,val:int>>"))
    airline = F.when(F.col("airline_names").isNull(), any_of("string")).otherwise(values(F.col("airline_names"), "string"))
    dest = F.when(F.col("destination_codes").isNull(), any_of("string")).otherwise(
        values(F.col("destination_codes"), "string")
    )
    year = F.when(F.col("slice_year").isNull(), any_of("int")).otherwise(values(F.array(F.col("slice_year")), "int"))
    out = slices.select("slice_id", airline.alias("_a"), dest.alias("_d"), year.alias("_y"), months.alias("_m"))
    for p in ("a", "d", "y", "m"):
        out = out.select("*", F.explode(f"_{p}").alias(f"_{p}x")).drop(f"_{p}")
        out = out.select("*", F.col(f"_{p}x.any").alias(f"{p}_any"), F.col(f"_{p}x.val").alias(f"{p}_val")).drop(f"_{p}x")
    return out


def selected_cells(wh: FlightWarehouse, slices: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """(slice_id, cell attributes, cell measures) for every cell a slice selects.

    ``cells`` may be a stored result of :func:`slice_cells`, so several slice
    reports share one pass over the fact.
    """
    cells = _cell_variants(cells if cells is not None else slice_cells(wh))
    return _slice_values(slices).join(cells, MATCH_COLS).select(
        "slice_id", "airline_name", "destination_code", "year", "month", *MEASURES
    )


def sliced_kpis(wh: FlightWarehouse, slices: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per slice: selected flights, total delay, mean price and mean duration (null over no facts)."""
    per_slice = selected_cells(wh, slices, cells).groupBy("slice_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    out = slices.select("slice_id").join(per_slice, "slice_id", "left")
    return out.select(
        "slice_id",
        F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
        F.col("delay").alias("total_delay"),
        F.try_divide(F.col("_cents").cast("double"), F.when(F.col("_priced") > 0, F.col("_priced")).cast("double")).alias(
            "avg_price"
        ),
        F.try_divide(F.col("_dur"), F.when(F.col("_durn") > 0, F.col("_durn")).cast("double")).alias("avg_duration"),
    ).orderBy("slice_id")


def dash_top_destinations(wh: FlightWarehouse, slices: DataFrame, k: int = 5, cells: DataFrame | None = None) -> DataFrame:
    """Per slice, its ``k`` busiest destination codes (ties by code), ranked 1..k."""
    per_dest = (
        selected_cells(wh, slices, cells)
        .where(F.col("destination_code").isNotNull())
        .groupBy("slice_id", "destination_code")
        .agg(F.sum("flights").cast("bigint").alias("flights"))
    )
    ranked = top_n_per_group(per_dest, ["slice_id"], [F.desc("flights"), F.asc("destination_code")], k, "dest_rank")
    return ranked.select(
        "slice_id", F.col("dest_rank").cast("int"), F.col("destination_code").alias("airport_code"), "flights"
    ).orderBy("slice_id", "dest_rank")


def dash_revenue_by_airline(wh: FlightWarehouse, slices: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per slice and airline name, ticket revenue (exact cents, as double) of the selected facts."""
    return (
        selected_cells(wh, slices, cells)
        .where(F.col("airline_name").isNotNull())
        .groupBy("slice_id", "airline_name")
        .agg(F.sum("_cents").cast("double").alias("revenue"))
        .orderBy("slice_id", "airline_name")
    )


def sliced_fact_members(wh: FlightWarehouse, slices: DataFrame) -> DataFrame:
    """(slice_id, fact_key) for every fact a slice selects.

    The selected cells (one row per slice and cell) are joined back to the
    labelled facts with null-safe equality, since a slice without a filter
    on an attribute also selects facts whose attribute is null. The cell
    list is broadcast when its measured size is under the broadcast limit.
    """
    cells = selected_cells(wh, slices).select("slice_id", "airline_name", "destination_code", "year", "month")
    n_cells = cells.count()
    if n_cells <= broadcast_row_limit(cells):
        cells = F.broadcast(cells)
    cells = cells.select(
        "slice_id", *[F.col(c).alias(f"_c_{c}") for c in ("airline_name", "destination_code", "year", "month")]
    )
    facts = labelled_facts(wh, "fact_key")
    cond = [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in ("airline_name", "destination_code", "year", "month")]
    return facts.join(cells, cond).select("slice_id", "fact_key")


def select_facts(
    wh: FlightWarehouse,
    airline_names=None,
    destination_codes=None,
    month_from: int | None = None,
    month_to: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Facts under one set of slicer choices; ``None`` means no filter on that attribute.

    Each filter selects dimension members and keeps the facts whose key is
    among them (a left semi join); the filters combine with AND. A fact whose
    key is null fails every filter on that key. Adaptive execution
    broadcasts whichever member list turns out small.
    """
    facts = wh.fact
    if airline_names is not None:
        chosen = wh.dim("airline").where(F.col("airline_name").isin(list(airline_names))).select("airline_key")
        facts = facts.join(chosen, "airline_key", "left_semi")
    if destination_codes is not None:
        chosen = wh.dim("airport").where(F.col("airport_code").isin(list(destination_codes)))
        facts = facts.join(chosen.select(F.col("airport_key").alias("destination_key")), "destination_key", "left_semi")
    if month_from is not None or month_to is not None or year is not None:
        times = wh.dim("time")
        if month_from is not None or month_to is not None:
            lo = 1 if month_from is None else month_from
            hi = 12 if month_to is None else month_to
            times = times.where(F.col("month").between(lo, hi))
        if year is not None:
            times = times.where(F.col("year") == year)
        facts = facts.join(times.select(F.col("time_key").alias("departure_key")), "departure_key", "left_semi")
    return facts
