"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from starmart.llm import blocks
from starmart.llm import simhash as S
from starmart.llm.components import connected_components


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, most):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= most and root[i] < root[j]:
                    root[j], changed = root[i], True
    return root


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n", "One", "a b c", "a b c d", "É x y  z A B a b a b a b", "w " * 9000]
    for text in texts:
        assert S.simhash(text, 4) % 2**64 == plain_fingerprint(text, 4)


def test_blocks_cover_every_choice_of_equal_segments():
    from itertools import combinations

    assert all(any(set(b) <= set(four) for b in S._blocks()) for four in combinations(range(8), 4))


def test_chain_filter_loses_no_pair():
    draw = np.random.default_rng(3)
    a = draw.integers(0, 2**64, 4000, dtype=np.uint64)
    b = a.copy()
    for row in range(4000):
        for bit in draw.choice(64, row % 8, replace=False):
            b[row] ^= np.uint64(1) << np.uint64(bit)
    assert (S.within(a, b, 4) == (np.bitwise_count(a ^ b) <= 4)).all()


def test_linked_fingerprints_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    draw = random.Random(11)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0}
    for centre in list(prints)[:6]:
        for _ in range(60):
            centre ^= sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 5)))
            prints.add(centre)
    ids = list(range(100, 100 + len(prints)))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    rows = spark.createDataFrame(list(zip(ids, signed)), "doc_id long, fingerprint long")
    found = {r.node: r.component for r in connected_components(S.link_fingerprints(rows)).collect()}
    assert {i: found.get(i, i) for i in ids} == plain_components(ids, list(prints), 4)


def test_documents_with_nulls_copies_and_no_rows(spark):
    words = " ".join(f"word{i}" for i in range(300))
    rows = [(5, words), (3, words + " more"), (9, words.upper()), (4, None), (2, ""), (7, "something else entirely here"), (None, words)]
    groups = S.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id: r.component_id for r in groups}
    assert len(groups) == 7
    assert {i: found[i] for i in (5, 3, 9, 4, 2, 7)} == {5: 3, 3: 3, 9: 3, 4: 2, 2: 2, 7: 7}
    assert S.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_wide_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(7, 7), (8, 7), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in [7, 8, *range(200, 400)]} == {7}
