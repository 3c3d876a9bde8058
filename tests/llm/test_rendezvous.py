"""Rendezvous sharding: stable keys, weights, growth, slots without gaps."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import shard_documents
from starmart.llm.rendezvous import assign_shards, shard_of, write_shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).select(
        shard_of(F.col("id"), [1.0] * 7).alias("a"), shard_of(F.col("id"), [1.0] * 8).alias("b")
    )
    moved = [r for r in rows.collect() if r.a != r.b]
    assert {r.b for r in moved} == {7}
    assert 5000 / 8 * 0.8 < len(moved) < 5000 / 8 * 1.2


def test_shares_follow_the_weights(spark):
    shares = Counter(r[0] for r in spark.range(20000).select(shard_of(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(shares) == {0, 1}
    assert shares[1] / 20000 == pytest.approx(0.75, abs=0.02)


def test_slots_have_no_gaps_with_null_and_repeated_keys(spark):
    rows = [(i % 40 or None, "x") for i in range(300)]
    placed = assign_shards(spark.createDataFrame(rows, "k long, part string"), "k", [1.0] * 3).collect()
    assert len(placed) == 300
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in placed if r.k is None}) == 1


def test_empty_table_and_bad_weights(spark):
    assert assign_shards(spark.createDataFrame([], "k long"), "k", [1.0]).count() == 0
    with pytest.raises(ValueError):
        shard_of(F.col("k"), [])


def test_written_shards_hold_every_row(spark, scratch):
    write_shards(spark.range(100), "id", [1.0, 1.0], f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").select("id").distinct().count() == 100


def test_documents_with_odd_rows(spark, odd):
    placed = shard_documents(spark, odd).toPandas()
    assert len(placed) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert set(placed["grown_shard"][placed["grown_shard"] != placed["shard"]]) <= {24}
    assert placed["text_crc32"].between(0, 2**32 - 1).all()
