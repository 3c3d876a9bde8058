"""Document fingerprints by MinHash over word shingles, computed for many texts at once in numpy.

Every window of five words is hashed; a shorter text is one window. A
fingerprint keeps, for each of 128 universal hash functions, the low byte of
the smallest value any window gets. Two texts agree in a position about as
often as their windows overlap, so comparing fingerprints estimates the Jaccard
similarity of the texts.

To find near duplicates, fingerprints are cut into bands of five positions.
Texts that share a band meet in a block, where whole fingerprints are compared.
A pair of similarity 0.8 shares none of the 25 bands once in 20,000 times.

An estimate near the border does not decide. Groups that only such estimates
connect are looked at again, this time by all the windows of their texts
(:func:`verified_near_duplicates`).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import link_by_tests, link_within_blocks
from starmart.llm.components import connected_components
from starmart.llm.shared import materialise, small_side

WIDTH = 5
FUNCTIONS = 128
SEED = 20_011
BAND = 5
SIMILAR_FROM = 0.8
# An estimate for a pair at the border strays further than this once in 1,000 times.
DOUBT = 0.12
# An odd base has an inverse modulo 2**64, which turns prefix sums into hashes of any stretch of bytes.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@functools.lru_cache(maxsize=1)
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of x -> (a * x + b) mod 2**64 >> 32, which is universal for 32-bit x."""
    draw = np.random.default_rng(SEED)
    return draw.integers(0, 2**64, FUNCTIONS, np.uint64) | np.uint64(1), draw.integers(0, 2**64, FUNCTIONS, np.uint64)


def window_hashes(texts: list[str | None], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of every text's word windows, end to end, and where each text's hashes start.

    Words are lower-cased and white space between them does not matter. A text without words has one fixed hash.
    """
    words = [(text or "").lower().encode("utf-8", "replace").split() for text in texts]
    counts = np.array([len(w) for w in words])
    lengths = np.fromiter((len(w) for text in words for w in text), np.int64, counts.sum())
    data = np.frombuffer(b" ".join(w for text in words for w in text), np.uint8)
    size = 1 << max(10, int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(BASE, size)[: len(data)], dtype=np.uint64)])
    word_start = np.concatenate([[0], np.cumsum(lengths + 1)])

    windows = np.maximum(counts - width + 1, 1)
    starts = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(windows.sum()) - starts[owner]
    base = (np.cumsum(counts) - counts)[owner]
    full = counts[owner] > 0
    low = np.where(full, base + at, 0)
    high = np.where(full, base + np.minimum(at + width, counts[owner]), 0)
    begin = word_start[low]
    end = np.where(full, word_start[high] - 1, begin)
    hashes = (sums[end] - sums[begin]) * _powers(_INVERSE, size)[begin] if len(data) else np.zeros(len(at), np.uint64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32), starts


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of 128 bytes per text."""
    if not texts:
        return np.empty((0, FUNCTIONS), np.uint8)
    hashes, starts = window_hashes(texts)
    found = np.empty((len(texts), FUNCTIONS), np.uint8)
    for k, (factor, shift) in enumerate(zip(*_hash_functions())):
        found[:, k] = np.minimum.reduceat((hashes * factor + shift) >> np.uint64(32), starts) & np.uint64(255)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row, without the matches that chance gives single bytes."""
    agree = (a == b).mean(axis=-1)
    return np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1)


def _decode(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, FUNCTIONS)


def _meetings(prints: DataFrame) -> DataFrame:
    """Columns block, doc_id and fingerprint: the fingerprints that share a band with another one, once per such band."""
    bands = [F.xxhash64(F.lit(at), F.substring("fingerprint", at + 1, BAND)) for at in range(0, FUNCTIONS - BAND + 1, BAND)]
    prints = prints.where("doc_id is not null")
    banded = prints.select("doc_id", F.explode(F.array(*bands)).alias("block"))
    shared = banded.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    return banded.join(shared, "block").join(prints, "doc_id").select("block", "doc_id", "fingerprint")


def link_fingerprints(prints: DataFrame, least: float = SIMILAR_FROM) -> DataFrame:
    """Links (a, b) that connect fingerprints as all pairs that share a band and are ``least`` alike do.

    ``prints`` has one row per distinct fingerprint with a doc_id that stands for it.
    """
    return link_within_blocks(_meetings(prints), _decode, lambda a, b: likeness(a, b) >= least)


def _distinct(prints: DataFrame) -> DataFrame:
    return materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "minhash-distinct")


def _grouped(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest doc_id that links lead to from every fingerprint, as component_id."""
    components = connected_components(links)
    return distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(prints: DataFrame, least: float = SIMILAR_FROM) -> DataFrame:
    """The group of every distinct fingerprint, by estimates alone: columns fingerprint and component_id.

    ``prints`` has the columns doc_id and fingerprint (binary). component_id is
    the smallest doc_id that links lead to, the fingerprint's own included.
    Fingerprints that only rows without a doc_id have form groups of their own,
    with a null component_id.
    """
    distinct = _distinct(prints)
    return _grouped(distinct, link_fingerprints(distinct, least)).drop("doc_id")


def _with_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose fingerprint is their text's, with group, fingerprint and sorted window hashes in one binary value."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = batch[at : at + 200]
            hashes, starts = window_hashes(list(rows["text"]))
            own = (signatures(list(rows["text"])) == _decode(rows["fingerprint"])).all(axis=1)
            windows = [np.unique(part).astype(np.uint32).tobytes() for part in np.split(hashes, starts[1:])]
            groups = rows["doc_id"].to_numpy(np.int64)
            packed = [g.tobytes() + p + w for g, p, w in zip(groups, rows["fingerprint"], windows)]
            yield pd.DataFrame({"block": rows["block"], "doc_id": groups, "fingerprint": packed})[own]


def _unpack(column: pd.Series) -> np.ndarray:
    rows = np.empty(len(column), [("group", np.int64), ("print", np.uint8, FUNCTIONS), ("windows", object)])
    for i, value in enumerate(column):
        windows = np.frombuffer(value, np.uint32, offset=8 + FUNCTIONS)
        rows[i] = np.frombuffer(value, np.int64, 1)[0], np.frombuffer(value, np.uint8, FUNCTIONS, 8), windows
    return rows


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The overlap of two sets of window hashes, each given without repeats."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def verified_near_duplicates(prints: DataFrame, texts: DataFrame, least: float = SIMILAR_FROM) -> DataFrame:
    """The group of every distinct fingerprint as :func:`near_duplicates` returns it, with doubtful pairs compared exactly.

    ``texts`` has the columns doc_id and text, from which the fingerprints were
    made. Estimates at least ``DOUBT`` above ``least`` form groups at once.
    Where lower ones, down to ``DOUBT`` below it, would connect such groups, all
    windows of their texts are compared. Only those texts are read again. Of
    rows that share a doc_id, those with another fingerprint do not count.
    """
    distinct = _distinct(prints)
    sure, possible = (lambda a, b: likeness(a, b) >= least + DOUBT), (lambda a, b: likeness(a, b) >= least - DOUBT)
    links = materialise(link_by_tests(_meetings(distinct), _decode, sure, possible), "minhash-links")
    groups = materialise(_grouped(distinct, links.where("test = 0").select("a", "b")), "minhash-groups")

    ends = [groups.select(F.col("doc_id").alias(end), F.col("component_id").alias(f"group_{end}")) for end in "ab"]
    doubtful = links.where("test = 1").join(ends[0], "a").join(ends[1], "b").where("group_a != group_b")
    blocks = connected_components(doubtful.select("group_a", "group_b"))
    members = groups.join(blocks, F.col("component_id") == F.col("node")).select(
        "doc_id", "fingerprint", F.col("component_id").alias("group"), F.col("component").alias("block")
    )
    members = materialise(members, "minhash-doubtful")
    again = texts.select("doc_id", "text").join(small_side(members), "doc_id")
    again = again.select("block", F.col("group").alias("doc_id"), "fingerprint", "text")
    rows = again.mapInPandas(_with_windows, "block long, doc_id long, fingerprint binary")

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        linked = a["group"] == b["group"]
        for i in np.flatnonzero(~linked & possible(a["print"], b["print"])):
            linked[i] = jaccard(a["windows"][i], b["windows"][i]) >= least
        return linked

    merged = connected_components(link_within_blocks(rows, _unpack, alike))
    return groups.join(merged, F.col("component_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "component_id").alias("component_id")
    )
