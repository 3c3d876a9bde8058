"""Links between fingerprints that meet in a block, found without listing all pairs of a large block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tells row by row which of two equally long arrays of fingerprints are linked.
Close = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Most fingerprints compared with each other in one go; larger blocks are split into pairs of parts.
BLOCK_ROWS = 20_000


def _connect(ids: np.ndarray, prints: np.ndarray, close: Close) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a block as all its close pairs would, without listing all of them.

    Each fingerprint reached is compared with those not yet reached, which then leave the comparison.
    """
    rest, reached = np.arange(len(ids)), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        found = close(prints[rest], np.repeat(prints[at : at + 1], len(rest), axis=0))
        if found.any():
            yield ids[rest[found]], np.full(found.sum(), ids[at])
            reached.extend(rest[found])
            rest = rest[~found]


def _links(
    rows: pd.DataFrame, decode: Callable[[pd.Series], np.ndarray], close: Close
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the rows of each block; rows of a block stand together."""
    block, part, ids = (rows[c].to_numpy() for c in ("block", "part", "doc_id"))
    prints = decode(rows["fingerprint"])
    starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])])
    sizes = np.diff(np.r_[starts, len(rows)])
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        yield from _connect(ids[start : start + size], prints[start : start + size], close)
    left = np.repeat(np.where(sizes > 32, 0, starts + sizes), sizes)  # where each row's block ends
    rows_at = np.arange(len(rows))
    for step in range(1, 32):
        rows_at = rows_at[rows_at + step < left[rows_at]]
        if not len(rows_at):
            break
        found = close(prints[rows_at], prints[rows_at + step])
        yield ids[rows_at[found]], ids[rows_at[found] + step]


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut only between blocks."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = held.iloc[-1]
        begun = ((held["block"] == last["block"]) & (held["part"] == last["part"])).to_numpy()
        if not begun.all():
            yield held[~begun]
            held = held[begun]
    if held is not None:
        yield held


def link_within_blocks(rows: DataFrame, decode: Callable[[pd.Series], np.ndarray], close: Close) -> DataFrame:
    """Links (a, b) that connect doc_ids as all close pairs within the blocks do; see :func:`link_by_tests`."""
    return link_by_tests(rows, decode, close).select("a", "b")


def link_by_tests(rows: DataFrame, decode: Callable[[pd.Series], np.ndarray], *tests: Close) -> DataFrame:
    """For every test, links (a, b, test) that connect doc_ids as all pairs within the blocks that pass it do.

    ``rows`` has the columns block (long), doc_id and fingerprint, with each
    fingerprint once per block. ``decode`` turns a column of fingerprints into an
    array with one row each, which the tests compare. ``test`` counts from 0.
    """
    large = rows.groupBy("block").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("parts"))
    rows = rows.join(large.where("parts > 1"), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("mine", mine).withColumn("other", other)
    rows = rows.withColumn("part", F.least("mine", "other") * F.col("parts") + F.greatest("mine", "other"))
    rows = rows.select("block", "part", "doc_id", "fingerprint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in _whole_blocks(batches):
            for number, close in enumerate(tests):
                for a, b in _links(blocks, decode, close):
                    yield pd.DataFrame({"a": a, "b": b, "test": number})

    return rows.repartition("block", "part").sortWithinPartitions("block", "part").mapInPandas(run, "a long, b long, test int")
