"""Helpers the corpus operators share: written intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.workspace import work_root

# Most rows a table may have to be sent to every executor.
BROADCAST_ROWS = 100_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the session's shared work folder that no other run uses."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from the written rows, so a lost executor costs a
    re-read instead of the whole lineage.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcasting when it is counted to be small; else leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
