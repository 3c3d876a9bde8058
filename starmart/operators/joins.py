"""Surrogate-key lookups from a fact to its dimensions.

A dimension is broadcast only when its row count, measured when it was
built, is under ``starmart.broadcast.maxRows``. Beyond that the lookup is a
shuffle join, and natural keys known to be hot (one passenger id on a tenth
of all bookings, say) are looked up first: their few dimension rows are
broadcast to the fact rows that carry them. Those rows then pass the shuffle
spread over many tasks, so no single one receives a hot key's rows. The facts
are read and computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "starmart.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
# Over how many hash values rows are spread that need no shuffled lookup.
SPREAD = 10_000


def broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def attach_key(
    facts: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    key_col: str,
    out_col: str,
    *,
    dim_rows: int | None = None,
    hot_values: DataFrame | None = None,
    null_safe: bool = False,
    also: Sequence[str] = (),
    row_key: str | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``dim`` and add ``dim[key_col]`` as ``out_col``.

    ``pairs`` lists (fact column, dimension column) natural-key pairs, so one
    dimension can serve several roles. A fact whose natural key is null, or
    names no dimension row, keeps a null key. ``dim`` must be unique on its
    natural key, so the fact row count never changes. With ``null_safe`` a
    null natural value matches a null dimension value (for dimensions where
    null is a member, such as a location without a city).

    ``hot_values`` (dimension natural-key columns only, few rows by
    construction) marks natural keys that carry many fact rows. The columns
    ``also`` of the dimension row are added beside its key. ``row_key`` names a
    column unique to each fact, so that no others are needed to tell facts apart.
    """
    tmp = [f"__{out_col}_{i}" for i in range(len(pairs))]
    lookup = dim.select(F.col(key_col).alias(out_col), *also, *[F.col(d).alias(t) for (_, d), t in zip(pairs, tmp)])

    def cond():
        return [
            F.col(f).eqNullSafe(F.col(t)) if null_safe else F.col(f) == F.col(t) for (f, _), t in zip(pairs, tmp)
        ]

    limit = broadcast_row_limit(facts)
    if dim_rows is not None and dim_rows <= limit:
        return facts.join(F.broadcast(lookup), cond(), "left").drop(*tmp)
    if hot_values is None:
        return facts.join(lookup, cond(), "left").drop(*tmp)

    hot = hot_values.select(*[F.col(d).alias(t) for (_, d), t in zip(pairs, tmp)]).distinct()
    # A hot member may have a null part, so its dimension row is found null-safely too.
    same = [lookup[t].eqNullSafe(hot[t]) for t in tmp]
    found = {c: f"__hot_{c}" for c in (out_col, *also)}
    hot_lookup = lookup.join(F.broadcast(hot), same, "left_semi").withColumnsRenamed(found)
    marked = facts.join(F.broadcast(hot_lookup), cond(), "left").drop(*tmp)

    # Rows with a hot key, or without any, match no row of the shuffled lookup and need not meet in one task.
    done = F.col(found[out_col]).isNotNull()
    if not null_safe:
        for f, _ in pairs:
            done = done | F.col(f).isNull()
    part = f"__{out_col}_part"
    marked = marked.withColumn(part, F.when(done, F.pmod(F.xxhash64(*([row_key] if row_key else facts.columns)), F.lit(SPREAD)) + 1).otherwise(0))
    # Written as a function of the key: the optimizer would take a plain 0 out of the join's keys.
    cold_lookup = lookup.withColumn(f"_{part}", F.when(F.col(out_col).isNotNull(), F.lit(0).cast("long")))
    joined = marked.join(cold_lookup.hint("shuffle_hash"), [*cond(), F.col(part) == F.col(f"_{part}")], "left")
    looked_up = [F.when(done, F.col(hot_col)).otherwise(F.col(c)).alias(c) for c, hot_col in found.items()]
    return joined.select(*facts.columns, *looked_up)
