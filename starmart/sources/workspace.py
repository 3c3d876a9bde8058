"""Where jobs keep the tables they write, and how they know a write finished.

Every table a job writes lives under a shared folder that all executors and
the Spark driver can reach. It is ``starmart.work.dir`` when the session sets
it, else a ``starmart`` folder inside the session's ``spark.checkpoint.dir``
(the cluster's shared checkpoint location). Without either setting a session
that runs on one machine (master ``local``) gets a temporary folder; on a
cluster, where every executor would write to its own disk, the job stops and
says so.

A multi-table load writes into a fresh attempt folder and is committed by
writing a small marker table last, naming that attempt. Readers trust a
folder only through its marker, so a load that stopped half way is redone in
a new attempt (never by deleting the old one), and a finished load is never
rewritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import pathlib
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "starmart.work.dir"
COMMIT_MARKER = "_committed"
SUMMARY_SCHEMA = "table_name string, row_count bigint, location string"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if not checkpoint and re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        spark.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="starmart-"))
        return spark.conf.get(WORK_DIR_CONF)
    if not checkpoint:
        raise RuntimeError(
            f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster; "
            "starmart writes its warehouse tables there"
        )
    return checkpoint.rstrip("/") + "/starmart"


def _code_digest() -> str:
    """A digest of this library's source, so tables built by other code are never reused.

    The text-corpus package builds no stored table and does not count.
    """
    digest = hashlib.sha256()
    package = pathlib.Path(__file__).resolve().parent.parent
    for source in sorted(package.rglob("*.py")):
        if source.relative_to(package).parts[0] != "llm":
            digest.update(source.relative_to(package).as_posix().encode())
            digest.update(source.read_bytes())
    return digest.hexdigest()


CODE_DIGEST = _code_digest()


def table_root(files: list[str]) -> str:
    """The folder holding all of a table's files (the file itself for a one-file table)."""
    if len(files) == 1:
        return files[0]
    return posixpath.commonpath(files) if all("://" not in f for f in files) else _common_uri(files)


def _common_uri(files: list[str]) -> str:
    scheme, _, rest = files[0].partition("://")
    return f"{scheme}://" + posixpath.commonpath([f.partition("://")[2] for f in files])


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files under ``paths`` (name, size, modification time) and of this library's code.

    The listing comes from Spark's ``binaryFile`` source with only metadata
    columns selected, so file contents are never read. One row per file
    reaches the Spark driver, which is what any file scan lists anyway.
    """
    digest = hashlib.sha256(CODE_DIGEST.encode())
    for path in paths:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path", "length", F.col("modificationTime").cast("long").alias("mtime"))
        )
        rows = sorted((r["path"], r["length"], r["mtime"]) for r in listing.collect())
        digest.update(json.dumps([path, rows]).encode())
    return digest.hexdigest()[:16]


def store_folder(spark: SparkSession, kind: str, source: str) -> str:
    """Where the lasting store of ``kind`` lies that is fed from ``source``, a path as the caller gave it.

    It stays the same while files are added to the source.
    """
    return f"{work_root(spark)}/{kind}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of that schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when the marker exists; resolving the path needs no Spark job."""
    try:
        spark.read.schema(SUMMARY_SCHEMA).json(f"{folder}/{COMMIT_MARKER}")
        return True
    except AnalysisException:
        return False


def new_attempt(folder: str) -> str:
    """A folder under ``folder`` that no earlier run has used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{folder}/attempt-{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, folder: str, summary: DataFrame, location: str) -> None:
    """Write the marker table (the load summary and where the load lives) that makes ``folder`` visible.

    When another job committed the same folder first, its load stays the
    visible one; this attempt is simply left unused.
    """
    try:
        summary.withColumn("location", F.lit(location)).coalesce(1).write.mode("errorifexists").json(
            f"{folder}/{COMMIT_MARKER}"
        )
    except Exception:
        if not is_committed(spark, folder):
            raise


def committed_location(spark: SparkSession, folder: str) -> str:
    """The committed attempt folder (the smallest, should two equal loads have committed at once)."""
    marker = spark.read.schema(SUMMARY_SCHEMA).json(f"{folder}/{COMMIT_MARKER}")
    return marker.agg(F.min("location")).first()[0]


def stored_table(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The committed table in ``folder``; what ``build`` returns is written there first if there is none."""
    if not is_committed(spark, folder):
        attempt = new_attempt(folder)
        build().write.parquet(attempt)
        rows = spark.read.parquet(attempt).count()
        commit(spark, folder, spark.createDataFrame([(name, rows)], "table_name string, row_count bigint"), attempt)
    return spark.read.parquet(committed_location(spark, folder))


def read_commit(spark: SparkSession, folder: str) -> DataFrame:
    """The load summary of the committed attempt."""
    marker = spark.read.schema(SUMMARY_SCHEMA).json(f"{folder}/{COMMIT_MARKER}")
    return marker.where(F.col("location") == F.lit(committed_location(spark, folder)))
