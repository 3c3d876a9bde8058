"""Comparing each row with its neighbour in a global order, with one shuffle and no global window."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.shared import materialise

Row = dict[str, Any]
Pairs = list[tuple[Row, Row | None]]

# Characters of text compared in one go.
BATCH_CHARS = 1_000_000


def compare_neighbours(
    rows: DataFrame,
    order: Sequence[str],
    text: str,
    compute: Callable[[Pairs], list[Row]],
    schema: str,
    group: str | None = None,
) -> DataFrame:
    """``compute`` applied to every row and its neighbour.

    The neighbour is the next row in ``order`` (which should start with
    ``group`` and end with a unique column). Within a ``group`` the last row
    takes the one before it, and a row that is alone gets None. Without a group
    the order is a circle: the last row's neighbour is the first.

    Rows are range-partitioned and sorted, so tasks see most neighbours side by
    side. Only the first and last row of each partition are settled afterwards,
    all of them in one small task. ``text`` names the column whose length
    bounds the batches given to ``compute``.
    """
    result = T.StructType.fromDDL(schema)
    edge = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("first", T.BooleanType()),
            T.StructField("last", T.BooleanType()),
            T.StructField("open", T.BooleanType()),
            T.StructField("row", rows.schema),
            T.StructField("before", rows.schema),
        ]
    )
    both = T.StructType([T.StructField("result", result), T.StructField("edge", edge)])

    def related(a: Row, b: Row | None) -> bool:
        return b is not None and (group is None or a[group] == b[group])

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        part, before, row = TaskContext.get().partitionId(), None, None
        first = True
        for following in _rows(batches):
            if row is not None:
                near = next((x for x in (following, before) if related(row, x)), None)
                unsure = first and near is None
                if first:
                    yield {"edge": {"part": part, "first": True, "last": False, "open": unsure, "row": row, "before": None}}
                if not unsure:
                    yield {"pair": (row, near)}
                first = False
            before, row = row, following
        if row is not None:
            before = before if related(row, before) else None
            yield {"edge": {"part": part, "first": first, "last": True, "open": True, "row": row, "before": before}}

    def at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        start = before = edge = None
        for following in _rows(batches):
            start = start or following
            if edge and edge["open"]:
                yield {"pair": (edge["row"], settled(edge, before, following))}
            before, edge = edge, following
        if edge and edge["open"]:
            yield {"pair": (edge["row"], settled(edge, before, start if group is None else None))}

    def settled(edge: Row, before: Row | None, following: Row | None) -> Row | None:
        candidates = [
            following["row"] if edge["last"] and following else None,
            edge["before"],
            before["row"] if edge["first"] and before else None,
        ]
        return next((x for x in candidates if related(edge["row"], x)), None)

    def run(walk: Callable, whole: T.StructType, wrap: Callable[[Row], Row]) -> Callable:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = to_arrow_schema(whole)
            pairs, edges, size = [], [], 0
            for item in walk(batches):
                if "edge" in item:
                    edges.append({"result": None, "edge": item["edge"]})
                else:
                    pairs.append(item["pair"])
                    size += len(item["pair"][0][text] or "")
                if size > BATCH_CHARS or len(pairs) == 5000:
                    yield pa.RecordBatch.from_pylist([wrap(r) for r in compute(pairs)], out)
                    pairs, size = [], 0
            yield pa.RecordBatch.from_pylist([wrap(r) for r in compute(pairs)] + edges, out)

        return task

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialise(ordered.mapInArrow(run(inside, both, lambda r: {"result": r, "edge": None}), both), "neighbours")
    edges = found.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions("part", "last")
    settled_edges = edges.mapInArrow(run(at_edges, result, lambda r: r), result)
    return found.where("edge is null").select("result.*").unionByName(settled_edges)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from batch.slice(start, 500).to_pylist()
