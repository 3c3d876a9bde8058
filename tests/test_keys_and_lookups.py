"""Dense keys do not depend on partitioning; the split lookup for big dimensions gives the broadcast result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.operators.joins import attach_key
from starmart.operators.keys import dense_keys


def test_dense_keys_are_1_to_n_in_key_order_for_any_partition_count(spark, scratch):
    # Made-up keys, with nulls, repeated prefixes and a skewed first column.
    rows = [(f"k{i % 7}", i if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int").dropDuplicates()
    expected = sorted(df.collect(), key=lambda r: (r.a, -1 if r.b is None else r.b))
    for parts in (1, 3, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        out = dense_keys(df.repartition(parts), ["a", "b"], "k", os.path.join(scratch, f"p{parts}"))
        got = out.table.orderBy("k").collect()
        assert out.rows == len(expected)
        assert [r.k for r in got] == list(range(1, len(expected) + 1))
        assert [(r.a, r.b) for r in got] == [(r.a, r.b) for r in expected]
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_lookup_matches_broadcast_lookup(spark):
    # A made-up fact with one hot natural key holding most rows, nulls and unknown keys.
    facts = spark.createDataFrame(
        [(i, "HOT" if i % 3 else f"P{i % 11}") for i in range(300)] + [(1000, None), (1001, "NOPE")],
        "id int, pid string",
    )
    dim = spark.createDataFrame([(k + 1, name) for k, name in enumerate(["HOT"] + [f"P{i}" for i in range(11)])], "key bigint, pid string")
    hot = spark.createDataFrame([("HOT",)], "pid string")
    small = attach_key(facts, dim, [("pid", "pid")], "key", "pk", dim_rows=12)
    spark.conf.set("starmart.broadcast.maxRows", "0")
    try:
        split = attach_key(facts, dim, [("pid", "pid")], "key", "pk", dim_rows=12, hot_values=hot)
        plain = attach_key(facts, dim, [("pid", "pid")], "key", "pk", dim_rows=12)
        for other in (split, plain):
            assert other.count() == facts.count()
            assert small.exceptAll(other).count() == 0 and other.exceptAll(small).count() == 0
    finally:
        spark.conf.unset("starmart.broadcast.maxRows")
    assert small.where(F.col("pid").isNull() | (F.col("pid") == "NOPE")).where(F.col("pk").isNotNull()).count() == 0


def test_hot_member_with_a_null_part_keeps_its_key(spark):
    # Made-up locations: most facts name a country without a city.
    facts = spark.createDataFrame([(i, "PE", None if i % 5 else "Lima") for i in range(60)], "id int, country string, city string")
    dim = spark.createDataFrame([(1, "PE", None), (2, "PE", "Lima")], "key bigint, country string, city string")
    hot = spark.createDataFrame([("PE", None)], "country string, city string")
    pairs = [("country", "country"), ("city", "city")]
    spark.conf.set("starmart.broadcast.maxRows", "0")
    try:
        found = attach_key(facts, dim, pairs, "key", "k", dim_rows=2, hot_values=hot, null_safe=True).collect()
    finally:
        spark.conf.unset("starmart.broadcast.maxRows")
    assert len(found) == 60
    assert all(r.k == (1 if r.city is None else 2) for r in found)


def test_facts_of_a_hot_key_are_read_once_and_spread_over_the_tasks(spark, scratch):
    # Made-up bookings: nine in ten name one agency, or nobody.
    path = os.path.join(scratch, "facts")
    spark.range(4000).selectExpr("id", "CASE WHEN id % 10 < 5 THEN 'HOT' WHEN id % 10 < 9 THEN NULL ELSE 'P' || id END AS pid").write.parquet(path)
    spark.read.parquet(path).where("pid IS NOT NULL").groupBy("pid").agg(F.min("id").alias("key")).write.parquet(f"{path}-dim")
    facts, dim = spark.read.parquet(path), spark.read.parquet(f"{path}-dim")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("starmart.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = spark.createDataFrame([("HOT",)], "pid string")
        found = attach_key(facts, dim, [("pid", "pid")], "key", "k", dim_rows=401, hot_values=hot, row_key="id")
        parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 4000 and max(parts) < 1000
        assert len([f for f in found.inputFiles() if "-dim" not in f]) == len(facts.inputFiles())
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Union") == 0
        assert found.where("pid = 'HOT'").select("k").distinct().count() == 1 and found.where("k IS NULL").count() == 1600
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("starmart.broadcast.maxRows")
