"""Dense surrogate keys 1..n in the order of a natural key, without a global window.

A ``row_number()`` over an unpartitioned window would send every row to one
task. Instead the rows are range-partitioned on the natural key, sorted
within each partition, and written once as Parquet. Each written file then
holds one contiguous, sorted slice of the key space, and the Parquet
``_metadata.row_index`` column gives every row its position inside its file.
One small aggregate (one row per file) yields each file's row count and first
key; ordering the files by first key gives each file's offset. The key is
``offset + row_index + 1``.

The numbering is read from immutable files, so it does not change when a
task or executor is lost and a stage is recomputed (range bounds are sampled
and would otherwise differ between attempts), and it does not depend on the
number of partitions. Only the per-file counts (one row per written file,
bounded by the write's partition count) reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_file"
ROW_COL = "_row"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_sorted(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted within partitions on ``order_cols`` (ascending, nulls first)."""
    ordered = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    return ordered.sortWithinPartitions(*order_cols)


def write_ordered(df: DataFrame, order_cols: Sequence[str], path: str, partitions: int | None = None) -> None:
    """Write ``df`` to the new folder ``path`` so that each output file is a sorted, disjoint slice of ``order_cols``."""
    range_sorted(df, order_cols, partitions).write.parquet(path)


def read_with_position(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_ordered` with each row's file and position in that file."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", F.col("_metadata.file_path").alias(FILE_COL), F.col("_metadata.row_index").alias(ROW_COL))
    )


@dataclass
class Numbered:
    """Rows with dense keys, and how many there are."""

    table: DataFrame
    rows: int


def number_rows(positioned: DataFrame, order_cols: Sequence[str], key_col: str) -> Numbered:
    """Add ``key_col`` = 1..n following ``order_cols`` to rows read by :func:`read_with_position`.

    Runs one aggregate (per-file row count and first key), computes the file
    offsets on the Spark driver from those few rows, and broadcasts them back.
    """
    spark = positioned.sparkSession
    stats = (
        positioned.groupBy(FILE_COL)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*_order(order_cols))).alias("_first"))
        .orderBy("_first")
        .select(FILE_COL, "_rows")
        .collect()
    )
    offsets, running = [], 0
    for r in stats:
        offsets.append((r[FILE_COL], running))
        running += r["_rows"]
    offset_df = spark.createDataFrame(offsets, f"{FILE_COL} string, _offset bigint")
    data_cols = [c for c in positioned.columns if c not in (FILE_COL, ROW_COL)]
    table = positioned.join(F.broadcast(offset_df), FILE_COL).select(
        (F.col("_offset") + F.col(ROW_COL) + F.lit(1)).cast("bigint").alias(key_col), *data_cols
    )
    return Numbered(table, running)


def dense_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, stage_path: str) -> Numbered:
    """``df`` with ``key_col`` = 1..n in ascending ``order_cols``; rows must be unique on ``order_cols``.

    ``df`` is written once to ``stage_path``; the result reads from there.
    """
    write_ordered(df, order_cols, stage_path)
    positioned = read_with_position(df.sparkSession, stage_path, df.schema)
    numbered = number_rows(positioned, order_cols, key_col)
    return Numbered(numbered.table.select(key_col, *df.columns), numbered.rows)
