"""Reports on the flight star.

Every report aggregates the fact table on its surrogate keys first (map-side
partial aggregation, so hot keys are combined before the shuffle) and only
then joins the few resulting rows to the dimensions for their labels. The
fact is never widened with dimension attributes row by row. Joins of
aggregated rows to dimensions are left to adaptive execution, which
broadcasts whichever side turns out small at run time.

Money is summed exactly in cents (``decimal(18,2)``) and returned as double;
means are such a sum over the count of non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import to_money
from starmart.operators.aggregates import top_k, top_n_per_group, with_share
from starmart.plans.flight_warehouse import WAREHOUSE_TABLES, FlightWarehouse

CANCELLED = "CANCELLED"
DELAYED = "DELAYED"


def _flown(fact: DataFrame) -> DataFrame:
    """Facts with a known status other than cancelled."""
    return fact.where(F.col("status").isNotNull() & (F.col("status") != CANCELLED))


def _money_parts(col: str = "ticket_price_usd_est"):
    return [F.sum(to_money(col)).alias("_cents"), F.count(col).alias("_priced")]


def _money_out(total: str = "_cents") -> F.Column:
    return F.col(total).cast("double")


def _mean(total: str, count: str) -> F.Column:
    return F.try_divide(F.col(total).cast("double"), F.when(F.col(count) > 0, F.col(count)).cast("double"))


def _airports(wh: FlightWarehouse, key: str, code: str) -> DataFrame:
    return wh.dim("airport").select(F.col("airport_key").alias(key), F.col("airport_code").alias(code))


def _airlines(wh: FlightWarehouse) -> DataFrame:
    return wh.dim("airline").select("airline_key", "airline_name")


def table_row_counts(wh: FlightWarehouse) -> DataFrame:
    """Row count of each warehouse table, largest first (one count per table, stacked)."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("row_count"), "table_name")


def flights_by_status(wh: FlightWarehouse) -> DataFrame:
    """Facts per status (null status its own row), most frequent first."""
    return wh.fact.groupBy("status").agg(F.count(F.lit(1)).alias("flights")).orderBy(F.desc("flights"), "status")


def top_destinations(wh: FlightWarehouse, k: int = 5) -> DataFrame:
    """The ``k`` destination airports with most facts, cancelled flights included; ties by code."""
    per_key = (
        wh.fact.where(F.col("destination_key").isNotNull())
        .groupBy("destination_key")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    labelled = per_key.join(_airports(wh, "destination_key", "airport_code"), "destination_key").select(
        "airport_code", "flights"
    )
    return top_k(labelled, [F.desc("flights"), F.asc("airport_code")], k)


def flights_by_gender(wh: FlightWarehouse) -> DataFrame:
    """Facts (bookings, not people) per passenger gender."""
    per_key = (
        wh.fact.where(F.col("passenger_key").isNotNull())
        .groupBy("passenger_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    genders = wh.dim("passenger").select("passenger_key", "gender")
    return (
        per_key.join(genders, "passenger_key")
        .groupBy("gender")
        .agg(F.sum("n").cast("bigint").alias("flights"))
        .orderBy(F.desc("flights"), "gender")
    )


def gender_share(wh: FlightWarehouse) -> DataFrame:
    """Facts per passenger gender and their share of all facts with a passenger."""
    return with_share(flights_by_gender(wh), "flights").select("gender", "flights", "share").orderBy(
        F.desc("flights"), "gender"
    )


def flights_by_class(wh: FlightWarehouse) -> DataFrame:
    """Facts per cabin class (exact text) and their share of all facts with a cabin."""
    per_key = wh.fact.where(F.col("cabin_key").isNotNull()).groupBy("cabin_key").agg(F.count(F.lit(1)).alias("n"))
    classes = wh.dim("cabin").select("cabin_key", "cabin_class")
    counts = per_key.join(classes, "cabin_key").groupBy("cabin_class").agg(F.sum("n").cast("bigint").alias("flights"))
    return with_share(counts, "flights").select("cabin_class", "flights", "share").orderBy(
        F.desc("flights"), "cabin_class"
    )


def revenue_by_airline(wh: FlightWarehouse) -> DataFrame:
    """Total and mean USD ticket revenue per airline name (codes sharing a name merge), cancellations included."""
    per_key = wh.fact.where(F.col("airline_key").isNotNull()).groupBy("airline_key").agg(*_money_parts())
    by_name = (
        per_key.join(_airlines(wh), "airline_key")
        .groupBy("airline_name")
        .agg(F.sum("_cents").alias("_cents"), F.sum("_priced").alias("_priced"))
    )
    return by_name.select(
        "airline_name", _money_out().alias("revenue"), _mean("_cents", "_priced").alias("avg_price")
    ).orderBy(F.desc_nulls_last("revenue"), "airline_name")


def route_revenue(wh: FlightWarehouse) -> DataFrame:
    """Revenue and flights per (airline name, origin, destination) over flown facts with all three keys."""
    per_key = (
        _flown(wh.fact)
        .where(F.col("airline_key").isNotNull() & F.col("origin_key").isNotNull() & F.col("destination_key").isNotNull())
        .groupBy("airline_key", "origin_key", "destination_key")
        .agg(F.sum(to_money("ticket_price_usd_est")).alias("_cents"), F.count(F.lit(1)).alias("flights"))
    )
    return (
        per_key.join(_airlines(wh), "airline_key")
        .join(_airports(wh, "origin_key", "origin"), "origin_key")
        .join(_airports(wh, "destination_key", "destination"), "destination_key")
        .groupBy("airline_name", "origin", "destination")
        .agg(F.sum("_cents").alias("_cents"), F.sum("flights").cast("bigint").alias("flights"))
        .select("airline_name", "origin", "destination", _money_out().alias("revenue"), "flights")
    )


def top_routes_per_airline(wh: FlightWarehouse, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue directed routes of each airline name, cancelled flights excluded."""
    ranked = top_n_per_group(
        route_revenue(wh),
        ["airline_name"],
        [F.desc_nulls_last("revenue"), F.asc("origin"), F.asc("destination")],
        n,
        rank_col="route_rank",
    )
    return ranked.select(
        "airline_name", "origin", "destination", "revenue", "flights", F.col("route_rank").cast("int")
    ).orderBy("airline_name", "route_rank")


# ---------------------------------------------------------------- monthly series


def _by_departure_month(wh: FlightWarehouse, *aggs) -> DataFrame:
    """Aggregate facts with a departure per (year, month)."""
    return wh.with_departure(wh.fact).groupBy("year", "month").agg(*aggs)


def _with_total(monthly: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Re-aggregate per (year, month) and overall in one pass (grouping sets: (year, month) and ())."""
    grouped = monthly.groupingSets([["year", "month"], []], "year", "month").agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return grouped


def flights_by_month(wh: FlightWarehouse) -> DataFrame:
    monthly = _by_departure_month(wh, F.count(F.lit(1)).alias("n"))
    out = _with_total(monthly, {"flights": F.sum("n").cast("bigint")})
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "flights").orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )


def delay_by_month(wh: FlightWarehouse) -> DataFrame:
    monthly = _by_departure_month(wh, F.sum("delay_min").alias("d"))
    out = _with_total(monthly, {"delay_min": F.sum("d")})
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "delay_min").orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )


def avg_price_by_month(wh: FlightWarehouse) -> DataFrame:
    monthly = _by_departure_month(wh, *_money_parts())
    out = _with_total(monthly, {"_cents": F.sum("_cents"), "_priced": F.sum("_priced")})
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), _mean("_cents", "_priced").alias("avg_price")
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def avg_duration_by_month(wh: FlightWarehouse) -> DataFrame:
    monthly = _by_departure_month(wh, F.sum("duration_min").alias("t"), F.count("duration_min").alias("c"))
    out = _with_total(monthly, {"t": F.sum("t"), "c": F.sum("c")})
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), _mean("t", "c").alias("avg_duration")
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def delay_by_year_airline(wh: FlightWarehouse) -> DataFrame:
    """Plain (not running) total delay per departure year and airline name."""
    per_key = (
        wh.with_departure(wh.fact.where(F.col("airline_key").isNotNull()))
        .groupBy("year", "airline_key")
        .agg(F.sum("delay_min").alias("d"))
    )
    return (
        per_key.join(_airlines(wh), "airline_key")
        .groupBy("year", "airline_name")
        .agg(F.sum("d").alias("delay_min"))
        .select(F.col("year").cast("int"), "airline_name", "delay_min")
        .orderBy("year", "airline_name")
    )


def airline_monthly_scorecard(wh: FlightWarehouse) -> DataFrame:
    """Per airline name and departure month: flights, cancellations, delays, revenue and mean duration."""
    per_key = (
        wh.with_departure(wh.fact.where(F.col("airline_key").isNotNull()))
        .groupBy("year", "month", "airline_key")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
            F.count_if(F.col("status") == DELAYED).alias("delayed"),
            F.sum("delay_min").alias("total_delay"),
            F.sum(to_money("ticket_price_usd_est")).alias("_cents"),
            F.sum("duration_min").alias("_dur"),
            F.count("duration_min").alias("_durn"),
        )
    )
    out = (
        per_key.join(_airlines(wh), "airline_key")
        .groupBy("airline_name", "year", "month")
        .agg(
            F.sum("flights").cast("bigint").alias("flights"),
            F.sum("cancelled").cast("bigint").alias("cancelled"),
            F.sum("delayed").cast("bigint").alias("delayed"),
            F.sum("total_delay").alias("total_delay"),
            F.sum("_cents").alias("_cents"),
            F.sum("_dur").alias("_dur"),
            F.sum("_durn").alias("_durn"),
        )
    )
    return out.select(
        "airline_name",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "flights",
        "cancelled",
        "delayed",
        "total_delay",
        _money_out().alias("revenue"),
        _mean("_dur", "_durn").alias("avg_duration"),
    ).orderBy("airline_name", "year", "month")


def route_revenue_by_month(wh: FlightWarehouse) -> DataFrame:
    """Revenue and flights per directed route and departure month, cancelled flights excluded."""
    per_key = (
        wh.with_departure(_flown(wh.fact).where(F.col("origin_key").isNotNull() & F.col("destination_key").isNotNull()))
        .groupBy("origin_key", "destination_key", "year", "month")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(to_money("ticket_price_usd_est")).alias("_cents"))
    )
    out = (
        per_key.join(_airports(wh, "origin_key", "origin"), "origin_key")
        .join(_airports(wh, "destination_key", "destination"), "destination_key")
        .groupBy("origin", "destination", "year", "month")
        .agg(F.sum("flights").cast("bigint").alias("flights"), F.sum("_cents").alias("_cents"))
    )
    return out.select(
        "origin", "destination", F.col("year").cast("int"), F.col("month").cast("int"), "flights",
        _money_out().alias("revenue"),
    ).orderBy("origin", "destination", "year", "month")


def cancellation_rate_by_route(wh: FlightWarehouse) -> DataFrame:
    """Share of cancelled facts per directed route."""
    per_key = (
        wh.fact.where(F.col("origin_key").isNotNull() & F.col("destination_key").isNotNull())
        .groupBy("origin_key", "destination_key")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("status") == CANCELLED).alias("cancelled"))
    )
    out = (
        per_key.join(_airports(wh, "origin_key", "origin"), "origin_key")
        .join(_airports(wh, "destination_key", "destination"), "destination_key")
        .groupBy("origin", "destination")
        .agg(F.sum("flights").cast("bigint").alias("flights"), F.sum("cancelled").cast("bigint").alias("cancelled"))
    )
    return out.select(
        "origin", "destination", "flights", "cancelled",
        (F.col("cancelled").cast("double") / F.col("flights").cast("double")).alias("cancel_rate"),
    ).orderBy("origin", "destination")


def delay_by_departure_hour(wh: FlightWarehouse) -> DataFrame:
    """Mean and total delay per hour (0-23) of the scheduled departure time."""
    per_hour = wh.with_departure(wh.fact).groupBy("hour")
    out = per_hour.agg(F.count(F.lit(1)).alias("flights"), F.sum("delay_min").alias("total_delay"))
    return out.select(
        "hour", "flights", "total_delay", (F.col("total_delay") / F.col("flights").cast("double")).alias("avg_delay")
    ).orderBy("hour")


def passenger_travel_summary(wh: FlightWarehouse) -> DataFrame:
    """Per passenger id: bookings, flown revenue, first and last departure, distinct destinations.

    The per-passenger aggregate is keyed by the passenger surrogate key; a
    placeholder id holding a large share of bookings is combined map-side
    before the shuffle. Distinct destinations are counted exactly from
    (passenger, destination) pairs, deduplicated by a first aggregation.
    """
    fact = wh.fact.where(F.col("passenger_key").isNotNull())
    flown = F.when(F.col("status").isNull() | (F.col("status") != CANCELLED), to_money("ticket_price_usd_est"))
    # Time keys follow the instants, so only the smallest and largest of each passenger are looked up.
    per_passenger = fact.groupBy("passenger_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(flown).alias("_cents"),
        F.min("departure_key").alias("_first"),
        F.max("departure_key").alias("_last"),
    )
    first, last = (
        wh.dim("time").select(F.col("time_key").alias(f"_{end}"), F.col("instant").alias(f"{end}_departure"))
        for end in ("first", "last")
    )
    dests = (
        fact.where(F.col("destination_key").isNotNull())
        .groupBy("passenger_key", "destination_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("passenger_key")
        .agg(F.count(F.lit(1)).alias("destinations"))
    )
    ids = wh.dim("passenger").select("passenger_key", "passenger_id")
    return (
        per_passenger.join(dests, "passenger_key", "left")
        .join(first, "_first", "left")
        .join(last, "_last", "left")
        .join(ids, "passenger_key")
        .select(
            "passenger_id",
            "bookings",
            _money_out().alias("revenue"),
            "first_departure",
            "last_departure",
            F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
        )
    )


def approx_distinct_passengers_by_month(wh: FlightWarehouse, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct passengers per departure month from mergeable HyperLogLog sketches.

    Each task keeps one sketch for every month it meets; those of a month are
    merged after the shuffle. With ``lg_config_k`` 14 the relative standard
    error is about 0.8%.
    """
    per_month = wh.with_departure(wh.fact.where(F.col("passenger_key").isNotNull())).groupBy("year", "month")
    sketches = per_month.agg(F.hll_sketch_agg("passenger_key", lg_config_k).alias("_sketch"))
    return sketches.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_passengers"),
    ).orderBy("year", "month")


def approx_delay_quantiles_by_airline(wh: FlightWarehouse, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile delay per airline name from Greenwald-Khanna sketches (rank error 1/accuracy)."""
    facts = wh.fact.where(F.col("airline_key").isNotNull()).select("airline_key", "delay_min")
    q = F.percentile_approx("delay_min", [0.5, 0.9], accuracy)
    return (
        facts.join(_airlines(wh), "airline_key")
        .groupBy("airline_name")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("airline_name", "flights", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p90_delay"))
        .orderBy("airline_name")
    )


def approx_top_routes(wh: FlightWarehouse, support: float = 0.02) -> DataFrame:
    """Directed routes carrying at least ``support`` of all flown facts.

    Route counts are aggregated on the surrogate keys with map-side partial
    aggregation; routes are bounded by airports squared, so the counts are
    exact (which meets any heavy-hitter error bound). The total is one
    number, computed first and used as a literal threshold.
    """
    flown = _flown(wh.fact).where(F.col("origin_key").isNotNull() & F.col("destination_key").isNotNull())
    total = flown.count()
    per_route = flown.groupBy("origin_key", "destination_key").agg(F.count(F.lit(1)).alias("flights"))
    heavy = per_route.where(F.col("flights") >= F.lit(support * total))
    return (
        heavy.join(_airports(wh, "origin_key", "origin"), "origin_key")
        .join(_airports(wh, "destination_key", "destination"), "destination_key")
        .select("origin", "destination", F.col("flights").cast("bigint"))
        .orderBy(F.desc("flights"), "origin", "destination")
    )


def booking_lead_time_by_month(wh: FlightWarehouse) -> DataFrame:
    """How far ahead flights are booked: per departure month, bookings with both instants and mean lead days.

    Lead time is departure minus booking in days (fractional). The cleaned rows
    hold both instants, so no lookup is needed; seconds are summed exactly.
    """
    booked = wh.clean().where(F.col("departure_datetime").isNotNull() & F.col("booking_datetime").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("booking_datetime"), F.col("departure_datetime"))
    per_month = booked.groupBy(F.year("departure_datetime").alias("year"), F.month("departure_datetime").alias("month"))
    sums = per_month.agg(F.count(F.lit(1)).alias("bookings"), F.sum(seconds).alias("_seconds"))
    return sums.select(
        "year", "month", "bookings", (F.col("_seconds") / F.lit(86400.0) / F.col("bookings")).alias("avg_lead_days")
    ).orderBy("year", "month")


def airline_on_time_performance(wh: FlightWarehouse) -> DataFrame:
    """Per airline name: flown facts, share on time, share delayed, and mean delay of delayed flights."""
    per_key = (
        _flown(wh.fact)
        .where(F.col("airline_key").isNotNull())
        .groupBy("airline_key")
        .agg(
            F.count(F.lit(1)).alias("flown"),
            F.count_if(F.col("status") == "ON_TIME").alias("on_time"),
            F.count_if(F.col("status") == DELAYED).alias("delayed"),
            F.sum(F.when(F.col("status") == DELAYED, F.col("delay_min"))).alias("_delay"),
        )
    )
    by_name = (
        per_key.join(_airlines(wh), "airline_key")
        .groupBy("airline_name")
        .agg(*[F.sum(c).alias(c) for c in ("flown", "on_time", "delayed", "_delay")])
    )
    return by_name.select(
        "airline_name",
        F.col("flown").cast("bigint").alias("flown"),
        (F.col("on_time") / F.col("flown")).alias("on_time_share"),
        (F.col("delayed") / F.col("flown")).alias("delayed_share"),
        _mean("_delay", "delayed").alias("avg_delay_when_delayed"),
    ).orderBy("airline_name")
