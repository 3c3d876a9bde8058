"""Ranking, top-k and share helpers over aggregated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Number rows within each group by ``order`` and keep the first ``n``.

    ``order`` must end in columns that make it total (ties broken by the
    group's own keys), so the kept rows do not depend on partitioning. Spark
    plans this as a per-group limit before the window, so only ``n`` rows
    per group and partition are shuffled.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by a total ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def with_share(df: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / total count`` where the total is computed over ``df`` itself.

    ``df`` is an aggregated result (one row per group), so the single-row total
    is small; it is attached with an aggregate window over the group rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"), total.cast("double")))


def preview(df: DataFrame, key, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a repeatable look at a table before and after cleaning."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)
