"""Correcting instants whose day and month were swapped when read, judged by the other instants of their line.

``03/05/2024 14:30`` is read month first. When that contradicts the rest of the
line (a flight that lands before it departs, a booking made after it) and exactly
one choice of readings agrees with everything, that choice is taken.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import other_reading
from starmart.plans.flight_cleaning import (
    CLEAN_FLIGHT_COLUMNS,
    INSTANT_COLUMNS,
    fill_age,
    first_copy_per_line,
    null_missing,
    standardise,
)

LONGEST_FLIGHT = "INTERVAL 24 HOURS"


def _fits(departure: Column, arrival: Column, booking: Column) -> Column:
    """True when no condition on the instants fails; a condition on a missing instant holds."""
    holds = lambda condition: F.coalesce(condition, F.lit(True))
    return (
        holds(booking <= departure)
        & holds(booking <= F.col("received_at"))
        & holds(arrival.between(departure, departure + F.expr(LONGEST_FLIGHT)))
    )


def repair_flight_dates(raw: DataFrame, median: float | None) -> DataFrame:
    """Cleaned bookings with their instants repaired, and ``outcome``: KEPT, REPAIRED or UNRESOLVED.

    ``median`` fills missing ages. Lines whose instants fit as cleaned are KEPT;
    those that no other choice of readings mends, or more than one, are
    UNRESOLVED and keep their cleaned instants too.
    """
    lines = null_missing(first_copy_per_line(raw))
    others = [f"_other_{c}" for c in INSTANT_COLUMNS]
    lines = lines.withColumns({other: other_reading(F.col(c)) for other, c in zip(others, INSTANT_COLUMNS)})
    cleaned = fill_age(standardise(lines, keep=tuple(others)), median)

    choices = []
    for swapped in product((False, True), repeat=len(INSTANT_COLUMNS)):
        chosen = [F.col(o if swap else c) for swap, o, c in zip(swapped, others, INSTANT_COLUMNS)]
        possible = F.lit(True)
        for swap, other in zip(swapped, others):
            possible = possible & F.col(other).isNotNull() if swap else possible
        named = F.struct(*[instant.alias(c) for instant, c in zip(chosen, INSTANT_COLUMNS)])
        choices.append(F.when(possible & _fits(*chosen), named))
    judged = cleaned.withColumn("_kept", choices[0].isNotNull()).withColumn("_fitting", F.array_compact(F.array(*choices[1:])))
    repaired = ~F.col("_kept") & (F.size("_fitting") == 1)
    instants = {c: F.when(repaired, F.get("_fitting", F.lit(0))[c]).otherwise(F.col(c)).alias(c) for c in INSTANT_COLUMNS}
    outcome = F.when(F.col("_kept"), "KEPT").when(repaired, "REPAIRED").otherwise("UNRESOLVED")
    return judged.select(*[instants.get(c, F.col(c)) for c in CLEAN_FLIGHT_COLUMNS], outcome.alias("outcome"))
