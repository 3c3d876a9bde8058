"""Dimension members: one row per natural key, with conflicts resolved deterministically.

A dimension is built by one aggregation over the cleaned rows grouped by the
natural key. The aggregation is partial on the map side, so only one row per
key and partition crosses the shuffle, however hot a key is. Attribute
conflicts (a passenger seen with two ages) are resolved by keeping the
smallest attribute tuple, which is independent of row order and
partitioning. The same aggregation counts the rows behind each key; keys
holding more than a fair share of a partition are reported as hot so that
lookups can split them off.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys

HOT_ROWS_CONF = "starmart.skew.hotRows"
ROWS_COL = "_rows"


@dataclass
class Dimension:
    """A keyed dimension, its size, and its hot natural keys."""

    name: str
    key: str
    natural: tuple[str, ...]
    table: DataFrame
    rows: int
    hot: DataFrame


def members(
    df: DataFrame,
    natural: Sequence[str],
    attributes: Sequence[str] = (),
    require: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct natural keys with the smallest attribute tuple and the row count behind each.

    Rows with a null in any ``require`` column (default: every natural column)
    are left out.
    """
    require = list(natural) if require is None else list(require)
    kept = df
    for c in require:
        kept = kept.where(F.col(c).isNotNull())
    aggs: list[Column] = [F.count(F.lit(1)).alias(ROWS_COL)]
    if attributes:
        aggs.append(F.min(F.struct(*[F.col(a) for a in attributes])).alias("_attrs"))
    grouped = kept.groupBy(*natural).agg(*aggs)
    return grouped.select(*natural, *[F.col(f"_attrs.{a}").alias(a) for a in attributes], ROWS_COL)


def hot_threshold(df: DataFrame, total_rows: int) -> int:
    spark = df.sparkSession
    explicit = spark.conf.get(HOT_ROWS_CONF, None)
    if explicit:
        return int(explicit)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, total_rows // max(1, partitions))


def build_dimension(
    name: str,
    member_rows: DataFrame,
    natural: Sequence[str],
    key: str,
    stage_path: str,
    total_rows: int,
    extra: Sequence[Column] = (),
) -> Dimension:
    """Number ``member_rows`` 1..n in ascending natural-key order and describe the result.

    ``member_rows`` comes from :func:`members`. ``extra`` columns are derived
    from the member columns (calendar parts of an instant, for instance).
    The hot-key table has at most ``total_rows / threshold`` rows, a bound
    fixed by configuration, not by the data.
    """
    threshold = hot_threshold(member_rows, total_rows)
    # The row counts travel with the staged members, so the hot keys are read
    # back from the stage instead of aggregating the cleaned rows again.
    numbered = dense_keys(member_rows, list(natural), key, stage_path)
    staged = numbered.table
    hot = staged.where(F.col(ROWS_COL) > threshold).select(*natural)
    keyed = staged.drop(ROWS_COL)
    if extra:
        keyed = keyed.select("*", *extra)
    return Dimension(name=name, key=key, natural=tuple(natural), table=keyed, rows=numbered.rows, hot=hot)
