"""Tasks of the large shuffles hold a bounded number of rows, whatever the session's partition count."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import partitions as P
from starmart.plans import flight_repairs as repairs
from starmart.plans import flight_warehouse as W
from starmart.sources.tables import FLIGHT_SOURCE_COLUMNS


def _lines(spark, n: int):
    """Made-up booking lines, every one delivered twice."""
    texts = {c: F.lit(None).cast("string") for c in FLIGHT_SOURCE_COLUMNS}
    texts["passenger_id"] = F.concat(F.lit("P"), F.col("id").cast("string"))
    texts["departure_datetime"] = F.lit("2024-03-05 14:30:00")
    once = spark.range(n).select(
        F.lit("a.csv").alias("source_file"),
        F.col("id").alias("line_no"),
        F.lit("2024-03-06 00:00:00").cast("timestamp_ntz").alias("received_at"),
        *[value.alias(c) for c, value in texts.items()],
    )
    return once.unionByName(once)


def test_partitions_grow_with_the_rows_and_are_restored(spark):
    before = spark.conf.get(P.PARTITIONS_CONF)
    with P.shuffles_sized_for(spark, 1001, rows_per_task=10):
        assert spark.conf.get(P.PARTITIONS_CONF) == "101"
    with P.shuffles_sized_for(spark, 1, rows_per_task=10):
        assert spark.conf.get(P.PARTITIONS_CONF) == before
    with pytest.raises(ZeroDivisionError), P.shuffles_sized_for(spark, 1001, rows_per_task=10):
        1 / 0
    assert spark.conf.get(P.PARTITIONS_CONF) == before


def test_load_sizes_its_shuffles_for_the_booking_lines(spark, scratch, monkeypatch):
    seen = []
    write = W._write_star
    monkeypatch.setattr(W, "_write_star", lambda s, *a: (seen.append(s.conf.get(P.PARTITIONS_CONF)), write(s, *a)))
    monkeypatch.setattr(P.shuffles_sized_for, "__defaults__", (10,))
    summary = W.load_star(spark, _lines(spark, 100), os.path.join(scratch, "star"))
    assert seen == ["20"]
    assert {r["table_name"]: r["row_count"] for r in summary.collect()}["fact_flights"] == 100


def test_repair_never_hashes_whole_lines(spark):
    repaired = repairs.repair_flight_dates(_lines(spark, 50), None)
    assert repaired.count() == 50
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan
