"""Session settings for large jobs, which keep their tasks small and quick.

With a fixed number of shuffle partitions the rows that one task sorts grow with
the input, until they no longer fit its memory and spill. Adaptive execution
merges partitions that turn out small, but never adds any.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 250_000
# Java compiles no method of more than 8000 bytes. Beyond that limit Spark cuts a row's code into smaller methods.
COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Queries run inside use ``settings``; afterwards the session has its own values again."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shuffles_sized_for(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> AbstractContextManager[None]:
    """Queries run inside shuffle ``rows`` rows into partitions of ``rows_per_task`` at most, on average.

    A session that asks for more partitions keeps its own number.
    """
    partitions = max(int(spark.conf.get(PARTITIONS_CONF)), -(-rows // rows_per_task))
    return session_settings(spark, {PARTITIONS_CONF: str(partitions)})
