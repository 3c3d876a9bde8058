"""Every version of a passenger's attributes, with the time from which it held.

Bookings mention gender, age and nationality, and often leave one out. After
each arrival of bookings a passenger's value is the last one known. Carrying
values forward needs a passenger's rows in order of time, but one placeholder id
may be on a tenth of all bookings. So each passenger's rows are split by day:

1. Bookings are combined, before the shuffle, to one row for each passenger and
   time of arrival, with the last known values among them.
2. Every day passes on its last values; a window over a passenger's days, few
   rows even for a placeholder, tells each day what was known before.
3. Within each day values are carried forward from there, and changes found.
   Numbers and ends of versions follow from the days' counts in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import null_if_missing, parse_decimal
from starmart.plans.flight_cleaning import LINE_KEY, standard_gender

ATTRIBUTES = ("gender", "age", "nationality")
ID = "passenger_id"


def _arrivals(raw: DataFrame) -> DataFrame:
    """One row for each passenger and received_at, with the last value of each attribute that is not missing."""
    text = lambda c: null_if_missing(F.col(c))
    known = raw.select(
        text("passenger_id").alias(ID),
        "received_at",
        *LINE_KEY,
        standard_gender(text("passenger_gender")).alias("gender"),
        F.floor(parse_decimal(text("passenger_age"))).try_cast("int").alias("age"),
        text("passenger_nationality").alias("nationality"),
    ).where(F.col(ID).isNotNull())
    last = [F.max(F.when(F.col(a).isNotNull(), F.struct(*LINE_KEY, a)))[a].alias(a) for a in ATTRIBUTES]
    return known.groupBy(ID, "received_at").agg(*last).withColumn("day", F.to_date("received_at"))


def passenger_history(raw: DataFrame) -> DataFrame:
    """Versions of the passengers in raw booking lines: passenger_id, version, attributes, valid_from, valid_to.

    Repeated lines change nothing. A version starts when a passenger first
    appears and whenever an attribute changes; the last one has no end.
    """
    arrivals = _arrivals(raw)
    days = Window.partitionBy(ID).orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    later = days.rowsBetween(1, Window.unboundedFollowing)
    in_day = Window.partitionBy(ID, "day").orderBy("received_at")

    last = [F.max(F.when(F.col(a).isNotNull(), F.struct("received_at", a)))[a].alias(a) for a in ATTRIBUTES]
    before = arrivals.groupBy(ID, "day").agg(*last).select(
        ID,
        "day",
        F.row_number().over(days).alias("_nth_day"),
        *[F.last(a, ignorenulls=True).over(earlier).alias(f"_before_{a}") for a in ATTRIBUTES],
    )
    carried = arrivals.join(before, [ID, "day"]).select(
        ID,
        "day",
        "received_at",
        "_nth_day",
        *[f"_before_{a}" for a in ATTRIBUTES],
        *[F.coalesce(F.last(a, ignorenulls=True).over(in_day), F.col(f"_before_{a}")).alias(a) for a in ATTRIBUTES],
    )
    nth = F.row_number().over(in_day)
    previous = [F.when(nth == 1, F.col(f"_before_{a}")).otherwise(F.lag(a).over(in_day)) for a in ATTRIBUTES]
    unchanged = F.lit(True)
    for a, value in zip(ATTRIBUTES, previous):
        unchanged = unchanged & F.col(a).eqNullSafe(value)
    starts = carried.withColumn("_starts", ~unchanged | ((F.col("_nth_day") == 1) & (nth == 1))).where("_starts")

    counts = starts.groupBy(ID, "day").agg(F.count("*").alias("_n"), F.min("received_at").alias("_first")).select(
        ID,
        "day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_passed"),
        F.first("_first").over(later).alias("_next"),
    )
    return starts.join(counts, [ID, "day"]).select(
        ID,
        (F.col("_passed") + F.row_number().over(in_day)).cast("int").alias("version"),
        *ATTRIBUTES,
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_day), F.col("_next")).alias("valid_to"),
    )
