"""Connected components of a link table, by rewriting links into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: columns node, component.

    ``links`` has two columns of numbers, in any direction and with repeats;
    nodes that appear in no link are not returned. Each pass first ties every
    node's larger neighbours to its smallest neighbour, then does the same
    with the smaller ones, until every link leads straight to the smallest
    node of its component. The number of passes grows with the logarithm of
    the longest chain. A node with very many links is no obstacle: only the
    minimum of its neighbours is aggregated, and the join that hands it back
    may be split.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    stars = materialise(links.select(high, low).where("high > low").distinct(), "links")
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = materialise(_tie_smaller(_tie_larger(stars)), "links")
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.union(centres)


def _summary(stars: DataFrame) -> tuple:
    """A count and an order-free checksum, to see when nothing changes any more."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _tie_larger(stars: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    return stars.select(F.col("low").alias("node"), "high").join(least, "node").select("high", F.col("least").alias("low"))


def _tie_smaller(stars: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    tied = stars.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.where("high > low").union(least).distinct()
