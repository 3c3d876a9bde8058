"""Mixing: targets against repeated sharing, amounts near targets, nested budgets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import count_words, mix, plan_mix, source_targets, take


def shared_out(sizes, weights, budget, most):
    """Hand out the budget by weight again and again, fixing sources that reach their limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = budget * sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


@pytest.fixture(scope="module")
def sized(spark):
    draw = random.Random(5)
    sources = ["b", "a", None, "", "é", "z"]
    rows = [(i, draw.choice(sources[: 1 + i % 6]), draw.choice([0, 1, 5, 40, 300])) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long").cache()


def test_targets_equal_repeated_sharing(sized):
    sizes = {r.source: r.s for r in sized.groupBy("source").agg(F.sum("size").alias("s")).collect()}
    found = {r.source: r.target for r in source_targets(sized).collect()}
    assert found == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2.0))


def test_taken_sizes_meet_targets_within_half_a_document(sized):
    taken = mix(sized, plan_mix(sized, source_targets(sized))).collect()
    assert len(taken) == 3000
    for source in {r.source for r in taken}:
        rows = [r for r in taken if r.source == source]
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2
        assert max(r.copies for r in rows) <= 2


def test_a_larger_budget_includes_the_smaller_one(sized):
    small, large = (
        {r.doc_id: r.copies for r in mix(sized, plan_mix(sized, source_targets(sized, budget=b))).collect()} for b in (0.5, 0.9)
    )
    assert all(small[i] <= large[i] for i in small)


def test_null_texts_repeated_rows_and_empty_tables(spark):
    texts = spark.createDataFrame([(None,), ("",), ("a b\tc  d\n",)], "text string")
    assert [r[0] for r in texts.select(count_words(F.col("text"))).collect()] == [0, 0, 3]
    same = spark.createDataFrame([(1, "a", 10)] * 4 + [(None, None, 0)], "doc_id long, source string, size long")
    assert [r.copies for r in mix(same, plan_mix(same, source_targets(same))).where("size > 0").collect()] in ([1] * 4, [2] * 4)
    empty = same.limit(0)
    assert mix(empty, plan_mix(empty, source_targets(empty))).count() == 0


def test_rows_are_repeated_as_taken(sized):
    """Documents keep columns that are named like those of the plan."""
    plan = plan_mix(sized, source_targets(sized))
    copies = {r.doc_id: r.copies for r in mix(sized, plan).collect()}
    named = sized.withColumn("copies", F.lit("x")).withColumn("target", F.lit("y"))
    taken = take(named, plan)
    assert taken.columns == named.columns
    assert Counter(r.doc_id for r in taken.collect()) == Counter(copies)
