"""Runs of repeated words against a plain search for every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm.periodic_runs import find_runs, repeated_runs


def plain_runs(words, shortest=12):
    """All runs, by comparing the words with themselves shifted by every possible period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 2, 3, 5])) for _ in range(draw.randint(0, 70))]
    if len(words) > 5 and draw.random() < 0.5:
        period = draw.randint(1, len(words) // 2)
        words = [words[i % period] for i in range(len(words))]
        words[draw.randrange(len(words))] = draw.randrange(3)
    return words


def test_runs_equal_plain_search():
    draw = random.Random(11)
    for _ in range(1500):
        words = made_up_words(draw)
        for shortest in (2, 12):
            found = find_runs(np.array(words, np.int64), np.zeros(len(words), np.int64), shortest)
            assert found == plain_runs(words, shortest), words


def test_texts_of_one_table(spark):
    draw = random.Random(12)
    odd = [None, "", " \n", "a", "a " * 12, "a a " * 30, "x " * 11, "é\x0bü " * 9]
    texts = odd + [" ".join(map(str, made_up_words(draw))) for _ in range(60)] + ["x " * 11]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for row in rows.select("text", repeated_runs(rows.text).alias("found")).select("text", "found.*").collect():
        words = (row.text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    empty = rows.limit(0).select(repeated_runs(rows.text).alias("found"))
    assert empty.count() == 0


def test_long_texts_of_one_word_and_of_a_long_period():
    same = np.zeros(200_000, np.int64)
    assert find_runs(same, same) == [(0, 200_000, 1)]
    period = np.random.default_rng(1).permutation(70_000)
    assert find_runs(np.tile(period, 3)[:-5], np.zeros(209_995, np.int64)) == [(0, 209_995, 70_000)]
