"""Weighted rendezvous hashing: which shard a record belongs to, from its key alone.

Every shard draws a number from the record's key; the smallest draw wins. A
shard's draw does not depend on the other shards, so adding one moves only
the records that the new shard wins, and removing one moves only its own.
Draws follow an exponential distribution with the shard's weight as rate,
which gives each shard its weight's share of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of the placing hash that split a shard while its slots are numbered.
SLOT_BITS = 10


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard's number (from 0) for ``key``; records without a key share one shard."""
    if not weights or any(w < 0 for w in weights) or not any(weights):
        raise ValueError("shards need weights of at least 0, one of them above 0")
    draws = [
        F.struct((-F.ln(_unit_interval(key, shard)) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight
    ]
    return F.array_min(F.array(*draws))["shard"]


def _unit_interval(key: Column, shard: int) -> Column:
    """A number strictly between 0 and 1, fixed by key and shard."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def with_slots(assigned: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number each shard's records from 0 without gaps, in the order of a hash of the key.

    A shard is split by the leading bits of that hash. Each part is numbered on
    its own and shifted by the number of records in the parts before it, so no
    task handles a whole shard. Rows that repeat a key get slots next to each
    other.
    """
    place, part, before = "_place", "_part", "_before"
    placed = assigned.withColumn(place, F.xxhash64(F.col(key), F.lit("slot")))
    placed = placed.withColumn(part, F.shiftrightunsigned(place, 64 - SLOT_BITS))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(shard, part).agg(F.count("*").alias("_rows"))
    offsets = sizes.select(shard, part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(shard, part).orderBy(place, key)
    numbered = placed.withColumn(slot, F.row_number().over(within)).join(offsets, [shard, part])
    return numbered.withColumn(slot, F.col(slot) - 1 + F.col(before)).drop(place, part, before)


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with their ``shard`` and their ``slot`` in it. An empty table stays empty."""
    return with_slots(records.withColumn("shard", shard_of(F.col(key), weights)), key)


def write_shards(records: DataFrame, key: str, weights: Sequence[float], folder: str) -> None:
    """Write ``records`` to a new folder as one Parquet subfolder per shard."""
    sharded = records.withColumn("shard", shard_of(F.col(key), weights))
    sharded.write.partitionBy("shard").parquet(folder)
