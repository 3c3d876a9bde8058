"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

Linking goes over distinct fingerprints, so copies cost nothing. The 64 bits
form a ring of eight 8-bit segments. If two fingerprints differ in at most
four bits, then from some segment on, every chain of n consecutive segments
differs in at most n * 4/8 bits (the pigeonhole principle carried along the
ring). A chain of five segments thus has three that are equal, so fingerprints
meet in blocks of three equal segments; there the chain condition prunes pairs
before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import link_within_blocks
from starmart.llm.components import connected_components
from starmart.llm.shared import materialise

SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 8
CHAIN = 5

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACE = 32


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words of the lower-cased text, or of all its words if fewer."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == _SPACE)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)][width - 1 :] or [len(line)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint as a signed number: a bit is set if more than half of the shingle hashes have it."""
    hashes = shingle_hashes(text or "", width)
    if not len(hashes):
        return 0
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint of every document's whole text; a text without words gets 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _blocks() -> list[tuple[int, ...]]:
    """Sets of three segments, from the chains, of which any four equal segments contain one."""
    chained = {
        tuple(sorted((start + step) % SEGMENTS for step in (0, *equal)))
        for start in range(SEGMENTS)
        for equal in combinations(range(1, CHAIN), 2)
        if all(sum(s not in equal for s in range(1, n)) <= n / 2 for n in range(1, CHAIN + 1))
    }
    open_sets, chosen = set(combinations(range(SEGMENTS), 4)), []
    while open_sets:
        best = max(sorted(chained), key=lambda block: sum(set(block) <= set(four) for four in open_sets))
        chosen.append(best)
        open_sets = {four for four in open_sets if not set(best) <= set(four)}
    return chosen


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of each pair by segment."""
    return np.bitwise_count((a ^ b).view(np.uint8).reshape(-1, SEGMENTS))


def within(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Which pairs of fingerprints differ in at most ``most`` bits; chains are checked first."""
    found = np.zeros(len(a), bool)
    segments = _differences(a, b)
    ring = np.concatenate([segments, segments[:, : CHAIN - 1]], axis=1).astype(np.int16)
    for start in range(SEGMENTS):
        chain = ring[:, start : start + CHAIN].cumsum(axis=1)
        found |= (chain * SEGMENTS <= np.arange(1, CHAIN + 1) * most).all(axis=1)
    pairs = np.flatnonzero(found)
    found[pairs] = np.bitwise_count(a[pairs] ^ b[pairs]) <= most
    return found


def link_fingerprints(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) that connect fingerprints as all pairs within ``most`` (up to 4) bits do.

    ``prints`` has one row per distinct fingerprint with a doc_id that stands for it.
    """
    if not 0 <= most <= SEGMENTS - 4:
        raise ValueError("blocks of three segments find pairs of at most 4 differing bits")
    segment = lambda k: F.shiftrightunsigned("fingerprint", SEGMENT_BITS * k).bitwiseAND(2**SEGMENT_BITS - 1)
    keys = []
    for number, block in enumerate(_blocks()):
        key = F.lit(number).cast("long")
        for k in block:
            key = F.shiftleft(key, SEGMENT_BITS).bitwiseOR(segment(k))
        keys.append(key)
    rows = prints.where("doc_id is not null").select("doc_id", "fingerprint", F.explode(F.array(*keys)).alias("block"))
    return link_within_blocks(
        rows, lambda column: column.to_numpy().view(np.uint64), lambda a, b: within(a, b, most)
    )


def near_duplicates(documents: DataFrame, width: int = 4, most: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``most``
    bits; component_id is the smallest doc_id that links lead to, the
    document's own included. Null and empty texts count as texts without words:
    fingerprint 0, linked like any other. Rows without a doc_id are fingerprinted
    but link nothing.
    """
    prints = materialise(fingerprints(documents, width), "simhash")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    components = connected_components(link_fingerprints(distinct, most))
    groups = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
