"""Data-quality checks, each returning a small DataFrame (or raising when a load must stop).

Every check is one aggregate over the table it inspects: counts per column
are computed side by side in a single pass and then unpivoted into one row
per column, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, measures: Mapping[str, callable], columns: Sequence[str]) -> DataFrame:
    """One row per column with ``rows`` and one count per measure (a predicate on the column).

    All counts come from a single aggregate, then ``unpivot`` turns the wide
    row into one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        for m, predicate in measures.items():
            aggs.append(F.count_if(predicate(F.col(c))).alias(f"{m}__{i}"))
    wide = df.agg(*aggs)
    stacked = wide.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}__{i}").alias(m) for m in measures])
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("p"),
    )
    return stacked.select(F.col("p.column_name").alias("column_name"), "rows", *[F.col(f"p.{m}").alias(m) for m in measures])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Natural keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_dimension(dim: DataFrame, name: str, key: str, natural: Sequence[str]) -> None:
    """Raise unless ``key`` is 1..n without gaps or repeats and the natural key is unique (one pass)."""
    stats = dim.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.struct(*[F.col(c) for c in natural])).alias("distinct_natural"),
    ).first()
    n = stats["n"]
    if n and not (stats["distinct_keys"] == n and stats["lo"] == 1 and stats["hi"] == n and stats["null_keys"] == 0):
        raise ValueError(f"{name}: keys are not dense 1..{n}: {stats.asDict()}")
    if stats["distinct_natural"] != n:
        raise ValueError(f"{name}: natural key {list(natural)} is not unique")


def dense_key_violations(fact: DataFrame, dim_sizes: Mapping[str, int], roles: Mapping[str, tuple[str, str, str]]) -> dict:
    """Per role, fact keys outside 1..n of a dimension already checked to hold exactly the keys 1..n.

    With dense dimension keys a key dangles exactly when it is out of that
    range, so one map-side aggregate over the fact's key columns replaces a
    join per role.
    """
    aggs = []
    for i, (role, (fact_col, dim_name, _)) in enumerate(roles.items()):
        k = F.col(fact_col)
        aggs.append(F.count_if(k.isNotNull() & ((k < 1) | (k > F.lit(dim_sizes[dim_name])))).alias(f"bad__{i}"))
    row = fact.agg(*aggs).first()
    return {role: row[f"bad__{i}"] for i, role in enumerate(roles) if row[f"bad__{i}"]}


def foreign_key_report(fact: DataFrame, dim_sizes: Mapping[str, int], roles: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Per role: facts checked, null keys, and non-null keys naming no dimension row.

    Dimensions hold exactly the keys 1..n, so a key names no row when it lies
    outside. All roles are counted in one pass over the fact, without a join.
    """
    aggs = [F.count(F.lit(1)).alias("checked")]
    rows = []
    for i, (role, (key, dim, _)) in enumerate(roles.items()):
        outside = ~F.col(key).between(1, dim_sizes[dim])
        aggs += [F.count_if(F.col(key).isNull()).alias(f"null__{i}"), F.count_if(outside).alias(f"dangling__{i}")]
        counts = F.col(f"null__{i}").alias("null_keys"), F.col(f"dangling__{i}").alias("dangling_keys")
        rows.append(F.struct(F.lit(role).alias("role"), "checked", *counts))
    return fact.agg(*aggs).select(F.inline(F.array(*rows)))


def length_report(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per column: the declared length, non-null values checked, and values longer than the limit."""
    aggs = []
    for i, (c, n) in enumerate(limits.items()):
        aggs.append(F.count(F.col(c)).alias(f"checked__{i}"))
        aggs.append(F.count_if(F.length(F.col(c)) > n).alias(f"long__{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(n).cast("int").alias("max_length"),
                        F.col(f"checked__{i}").alias("checked"),
                        F.col(f"long__{i}").alias("too_long"),
                    )
                    for i, (c, n) in enumerate(limits.items())
                ]
            )
        ).alias("p")
    ).select("p.*")
