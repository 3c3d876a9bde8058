"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random draw. A source's budget takes all its
documents as often as it fits whole, then those with a draw below a
threshold. The threshold comes from histograms: sizes are summed per source
and draw range, the range in which the budget ends is split again, and so on
until one document is left in it. No step sorts documents, and a larger budget
always includes what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.shared import materialise, small_side

DRAW_BITS = 60
LEVEL_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 without a text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """What each source should contribute: columns source, source_size, target.

    Sources in code-point order (null last) take the weights in turn and share
    ``budget`` times all sizes by them. No target exceeds ``most`` times its
    source's size; what is above is shared among the others by weight. With
    every source at its limit or at weight times one common level, that level
    is the largest of the levels reached by capping the first k sources in the
    order of limit by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turn, (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.col("total") - capped) / open_weight)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken and below which draw once more.

    ``sized`` has doc_id, source and size; ``targets`` is what
    :func:`source_targets` returns. Per source the sizes taken miss the target
    by at most half of one document. Rows with the same doc_id share a draw and
    are taken together. Sources without words take nothing.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    needs = targets.withColumn("_whole", whole).withColumn(
        "_need", F.col("target") - F.col("_whole") * F.col("source_size")
    )
    drawn = sized.select("source", "size", _draw(F.col("doc_id")).alias("_draw"))
    return _thresholds(drawn, needs.withColumnRenamed("source", "_source"))


def _draw(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - DRAW_BITS)


def _with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` joined to their source's plan, with ``_copies``."""
    names = {c: f"_plan_{c}" for c in ("source_size", "target")}
    taken = documents.join(small_side(plan.withColumnsRenamed(names)), F.col("source").eqNullSafe(F.col("_source")), "left")
    copies = F.col("_whole") + (_draw(F.col("doc_id")) < F.col("_below")).cast("int")
    return taken.withColumn("_copies", F.coalesce(copies, F.lit(0)).cast("int"))


def mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` with copies, how often the plan takes each, and their source's source_size and target.

    Columns of these names that the documents already have are replaced.
    """
    others = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    added = {"_plan_source_size": "source_size", "_plan_target": "target", "_copies": "copies"}
    return _with_copies(documents, plan).select(*others, *[F.col(c).alias(name) for c, name in added.items()])


def take(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Each of the ``documents``, with all its columns, as often as the plan takes it."""
    taken = _with_copies(documents, plan).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)


def _thresholds(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the draw below which each source's documents meet its need."""
    state = materialise(
        plan.select("*", F.lit(0).cast("long").alias("_range"), F.lit(0.0).alias("_passed"), F.lit(0).cast("long").alias("_below")),
        "mixing-plan",
    )
    for shift in range(DRAW_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = drawn.select("source", "size", "_draw").join(
            small_side(state.select("_source", "_range")),
            F.col("source").eqNullSafe(F.col("_source"))
            & (F.shiftright("_draw", shift + LEVEL_BITS) == F.col("_range")),
        )
        histogram = inside.groupBy("_source", F.shiftright("_draw", shift).alias("_bucket")).agg(
            F.sum("size").alias("_size"), F.min("_draw").alias("_first"), F.max("_draw").alias("_last")
        )
        state = materialise(_boundary(state, histogram), "mixing-level")
        if state.where("_first < _last").isEmpty():
            break
    return state.select("_source", "source_size", "target", "_whole", "_need", "_below")


def _boundary(state: DataFrame, histogram: DataFrame) -> DataFrame:
    """The bucket of each source in which its need ends, and the threshold if the bucket were not split again."""
    running = Window.partitionBy("_source").orderBy("_bucket")
    plan = state.select("_source", "source_size", "target", "_whole", "_need", "_passed")
    reached = (
        plan.withColumnRenamed("_source", "_owner")
        .join(histogram, F.col("_owner").eqNullSafe(F.col("_source")))
        .withColumn("_upto", F.col("_passed") + F.sum("_size").over(running))
        .withColumn("_over", F.col("_upto") >= F.col("_need"))
    )
    first_over = reached.where("_over").groupBy("_owner").agg(F.min_by(F.struct(*reached.columns), "_bucket").alias("b"))
    before = F.col("b._upto") - F.col("b._size")
    nearer = F.col("b._upto") - F.col("b._need") < F.col("b._need") - before
    return first_over.select(
        F.col("b._source").alias("_source"),
        *[F.col(f"b.{c}").alias(c) for c in ("source_size", "target", "_whole", "_need")],
        F.col("b._bucket").alias("_range"),
        before.alias("_passed"),
        F.when(nearer, F.col("b._last") + 1).otherwise(F.col("b._first")).alias("_below"),
        F.col("b._first").alias("_first"),
        F.col("b._last").alias("_last"),
    )
