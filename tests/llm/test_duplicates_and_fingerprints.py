"""Exact duplicates with lasting state, neighbours across partitions, MinHash estimates."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import minhash as M
from starmart.llm.neighbours import compare_neighbours
from starmart.llm.queries import fingerprint_documents
from starmart.llm.streaming_dedup import exact_duplicates, without_exact_duplicates

DOCS = [(5, "a b"), (3, "ab"), (9, " a\tb\n"), (2, None), (1, ""), (4, "  "), (7, "A b"), (8, "a b"), (6, "ab"), (6, "ab")]


def plain_groups(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g)) for g in groups.values() for _, doc_id in g}


def as_groups(rows):
    return {r.doc_id: (r.keep_id, r.group_size) for r in rows}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def test_groups_match_plain_python(docs):
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(DOCS)
    assert as_groups(rows) == plain_groups(DOCS)
    assert sum(r.kept for r in rows) == len({r.digest for r in rows})


def test_texts_are_compared_in_full_when_digests_agree(docs):
    rows = exact_duplicates(docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert as_groups(rows) == plain_groups(DOCS)


def test_later_documents_meet_earlier_ones(docs, scratch):
    exact_duplicates(docs.where("doc_id < 5"), folder=f"{scratch}/state").collect()
    later = exact_duplicates(docs.where("doc_id >= 5"), folder=f"{scratch}/state").collect()
    assert as_groups(later) == {i: g for i, g in plain_groups(DOCS).items() if i >= 5}


def test_kept_documents_keep_their_columns(spark, docs):
    kept = without_exact_duplicates(docs.withColumn("digest", F.lit(1)).withColumn("group_size", F.lit(2)))
    assert kept.columns == ["doc_id", "text", "digest", "group_size"]
    assert sorted(r.doc_id for r in kept.collect()) == [4, 7, 8, 9]
    assert without_exact_duplicates(docs.limit(0)).count() == 0


def neighbours(rows, group):
    compute = lambda pairs: [{"id": row["id"], "near": near and near["id"]} for row, near in pairs]
    found = compare_neighbours(rows, [*([group] if group else []), "id"], "text", compute, "id long, near long", group)
    return {r.id: r.near for r in found.collect()}


@pytest.mark.parametrize("parts", ["1", "3", "50"])
def test_neighbours_do_not_depend_on_partitions(spark, parts):
    rows = spark.range(40).select((F.col("id") * 3).alias("id"), F.lit("x").alias("text"), (F.col("id") / 13).cast("int").alias("g"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert neighbours(rows, None) == {3 * i: 3 * ((i + 1) % 40) for i in range(40)}
        last = {12, 25, 38}
        assert neighbours(rows, "g") == {3 * i: 3 * (i - 1 if i in last else i + 1) for i in range(39)} | {117: None}
        assert neighbours(rows.limit(0), None) == {}
        assert neighbours(rows.limit(1), None) == {0: 0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def plain_similarity(a, b):
    sets = []
    for text in (a, b):
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_estimates_the_overlap_of_windows():
    draw = np.random.default_rng(1)
    words = [f"w{i}" for i in range(3000)]
    base = list(draw.choice(words, 800))
    texts = [" ".join(base[:cut] + list(draw.choice(words, 800 - cut))) for cut in range(0, 801, 100)]
    found = M.signatures([" ".join(base), *texts])
    for text, likeness in zip(texts, M.likeness(found[:1], found[1:])):
        assert likeness == pytest.approx(plain_similarity(" ".join(base), text), abs=0.16)


def test_next_document_is_the_real_one_in_every_partition(spark, scratch):
    # Made-up texts; every second one equals the one before it.
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(30)) for i in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    for key, value in held.items():
        spark.conf.set(key, value)
    try:
        found = {r.doc_id: r.near_next for r in fingerprint_documents(spark, scratch).select("doc_id", "near_next").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    prints = M.signatures(texts)
    assert found == {i: float(M.likeness(prints[i], prints[(i + 1) % 60])) for i in range(60)}
    assert all(found[i] == 1 for i in range(0, 60, 2))


def test_equal_texts_have_equal_fingerprints_in_any_company():
    texts = ["one two three", None, "", " ", "x", "one  TWO\nthree", "a b c d e f g" * 500]
    together = M.signatures(texts)
    for text, found in zip(texts, together):
        assert (M.signatures([text])[0] == found).all()
    assert (together[0] == together[5]).all() and (together[1] == together[3]).all()
    assert (together[0] != together[4]).any()
    assert M.signatures([]).shape == (0, M.FUNCTIONS)


def test_short_texts_with_changed_ends_stay_near_duplicates(spark):
    # Made-up texts of 40 to 60 words, each followed by a copy whose first and last word differ.
    texts = []
    for size in range(40, 61):
        words = [f"w{size}x{i}" for i in range(size)]
        texts += [" ".join(words), " ".join(["first", *words[1:-1], "last"])]
    assert all(plain_similarity(*texts[i : i + 2]) > 0.88 for i in range(0, len(texts), 2))
    prints = [bytes(p) for p in M.signatures(texts)]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint binary")
    found = {bytes(r.fingerprint): r.component_id for r in M.near_duplicates(rows).collect()}
    assert [found[p] for p in prints] == [i - i % 2 for i in range(len(texts))]


def test_near_duplicate_groups_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", "short"]
    for _ in range(6):
        text = list(draw.choice(words, 300))
        for _ in range(40):
            text = list(text)
            text[draw.integers(300)] = "changed"
            texts.append(" ".join(text))
        texts.append(texts[-1])
    prints = M.signatures(texts)
    root = list(range(len(texts)))
    for i in range(len(texts)):
        near = M.likeness(prints, prints[i : i + 1]) >= 0.8
        joined = {root[j] for j in np.flatnonzero(near)}
        root = [min(joined) if r in joined else r for r in root]
    rows = spark.createDataFrame([(i, bytes(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint binary")
    found = {bytes(r.fingerprint): r.component_id for r in M.near_duplicates(rows).collect()}
    assert [found[bytes(p)] for p in prints] == root
    assert M.near_duplicates(rows.limit(0)).count() == 0
    assert [r.component_id for r in M.near_duplicates(rows.limit(1).withColumn("doc_id", F.lit(None).cast("long"))).collect()] == [None]


def test_documents_passed_again_count_once(spark, scratch):
    """As after a failed job: the same rows, from files or not, meet the state that already knows them."""
    rows = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (None, "c")], "doc_id long, text string")
    rows.write.parquet(f"{scratch}/rows")
    for name, again in (("files", spark.read.parquet(f"{scratch}/rows")), ("rows", rows.where("doc_id is not null"))):
        verdicts = [
            sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(again, f"{scratch}/{name}").collect())
            for _ in range(2)
        ]
        assert verdicts[0] == verdicts[1] and sum(v[3] for v in verdicts[0]) == 2
    later = spark.createDataFrame([(4, "a  b "), (1, "a b")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(later, f"{scratch}/rows").collect()}
    assert found == {4: (4, 3, True), 1: (4, 3, False)}


def test_pairs_near_the_border_are_grouped_by_their_exact_overlap(spark):
    """Made-up texts, each with a copy whose overlap lies below, at or above 0.8."""
    texts, expected = [None, ""], [0, 0]
    for size in range(100, 260, 4):
        words = [f"w{size}x{i}" for i in range(size)]
        for changed in (size // 10 - 2, size // 10, size // 10 + 2, size // 9 + 3):
            words = [f"{word}y{changed}" for word in words]
            # Changed words at the end leave one window less each.
            copy = words[: size - changed] + [f"new{i}" for i in range(changed)]
            pair = " ".join(words), " ".join(copy)
            expected += [len(texts), len(texts) + (plain_similarity(*pair) < 0.8)]
            texts += pair
    assert 20 < sum(expected[i] == i - 1 for i in range(3, len(texts), 2)) < 140
    rows = spark.createDataFrame(list(enumerate(texts)) + [(5, "another text with a known number"), (None, "x")], "doc_id long, text string")
    prints = [bytes(p) for p in M.signatures(texts)]
    own = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint binary")
    found = {bytes(r.fingerprint): r.component_id for r in M.verified_near_duplicates(own, rows).collect()}
    assert [found[p] for p in prints] == expected
    assert M.verified_near_duplicates(own.limit(0), rows.limit(0)).count() == 0
