"""Exact duplicates over a stream of documents, with state that never expires.

Documents are compared without their ASCII white space. Each arrival is
reduced to a digest, its doc_id and the place its text can be read from (file
and row). A streaming aggregation keeps one entry per digest in a disk-backed
state store: how many documents had it, and which of them stays. Documents that
arrive later meet everything seen before.

Equal digests are only a hint. The texts of every group with more than one
member are read again and compared in full; should they differ, the group is
parted by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import materialise, new_folder
from starmart.sources.workspace import read_if_present

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The state lives on disk. Without preallocated log files, a store of few entries takes little space.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
ARRIVAL = "doc_id long, located string, n_points long, digest string"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(documents: DataFrame) -> DataFrame:
    """``documents`` with the file and row that hold each as ``located``; rows that come from no file are written first."""
    documents = documents.drop("located")
    at = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias("located")
    try:
        return documents.select("*", at)
    except AnalysisException:
        return materialise(documents, "contents").select("*", at)


def _best() -> Column:
    """Orders the members of a group: most code points first, then the smallest doc_id (none last)."""
    return F.struct(
        (-F.col("n_points")).alias("points"), F.isnull("doc_id").alias("nameless"), F.col("doc_id"), F.col("located")
    )


def remember(arrivals: DataFrame, folder: str) -> DataFrame:
    """Add ``arrivals`` to the state kept in ``folder``; returns every group seen so far.

    The result has digest, group_size and best (whose doc_id and located name
    the member that stays). A call that was cut short is completed by the next
    one: files already counted are not counted again.
    """
    spark = arrivals.sparkSession
    arrivals.write.mode("append").parquet(f"{folder}/arrivals")
    groups = (
        spark.readStream.schema(ARRIVAL)
        .parquet(f"{folder}/arrivals")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(_best()).alias("best"))
    )
    _run_to_end(spark, groups, folder)
    latest = F.max_by(F.struct("group_size", "best"), F.struct("epoch", "group_size")).alias("now")
    known = spark.read.parquet(f"{folder}/groups").groupBy("digest").agg(latest)
    return known.select("digest", "now.group_size", "now.best")


def _run_to_end(spark: SparkSession, groups: DataFrame, folder: str) -> None:
    """Process all waiting arrivals; each epoch adds the groups it changed. A repeated epoch repeats its rows."""

    def store(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{folder}/groups")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(store)
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _recognised(arrivals: DataFrame, folder: str) -> DataFrame:
    """``arrivals`` with ``entry``, the place under which the state in ``folder`` knows each; null for new ones.

    A document is known by its doc_id and digest, or by its place if it has no
    doc_id. Of rows that repeat both, the first is matched with the first, and so on.
    """
    earlier = read_if_present(arrivals.sparkSession, f"{folder}/arrivals", ARRIVAL)
    name = F.coalesce(F.col("doc_id").cast("string"), "located")
    nth = F.row_number().over(Window.partitionBy("_name", "digest").orderBy("located"))
    numbered = lambda rows: rows.withColumn("_name", name).withColumn("_nth", nth)
    known = numbered(earlier).select("_name", "digest", "_nth", F.col("located").alias("entry"))
    return numbered(arrivals).join(known, ["_name", "digest", "_nth"], "left").select(*arrivals.columns, "entry")


def exact_duplicates(
    documents: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest and located.

    Of documents that are equal without white space, the one with the most
    code points stays, then the one with the smallest doc_id. Null and empty
    texts are equal. With a ``folder`` from earlier calls, documents also meet
    those of the earlier calls, which then keep their place in the groups; the
    folder belongs to this operator alone. Documents passed again, as after a
    failed job, are recognised and count once. An empty table gives no rows. Rows
    that already went through :func:`located` keep their places.
    """
    contents = documents if "located" in documents.columns else located(documents)
    plain = without_space(F.col("text"))
    arrivals = materialise(
        contents.select(
            F.col("doc_id").cast("long"),
            "located",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_points"),
            digest(plain).alias("digest"),
        ),
        "arrivals",
    )
    if arrivals.isEmpty():
        nothing = {"group_size": F.lit(0).cast("long"), "best": _best(), "entry": F.col("located")}
        return _verdict(arrivals.withColumns(nothing))
    if folder is None:
        groups = remember(arrivals, new_folder(documents.sparkSession, "dedup-state"))
        arrivals = arrivals.withColumn("entry", F.col("located"))
    else:
        arrivals = materialise(_recognised(arrivals, folder), "recognised")
        groups = remember(arrivals.where("entry is null").drop("entry"), folder)
        arrivals = arrivals.withColumn("entry", F.coalesce("entry", "located"))
    members = arrivals.join(groups, "digest")
    texts = contents.select("located", plain.alias("plain"))
    clashes = materialise(_clashing_digests(members, texts), "clashes")
    if clashes.isEmpty():
        return _verdict(members)
    apart = _parted(arrivals.join(clashes, "digest"), texts)
    return _verdict(members.join(clashes, "digest", "left_anti")).unionByName(_verdict(apart))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns (but for one named ``located``)."""
    rows = located(documents)
    return rows.join(exact_duplicates(rows).where("kept").select("located"), "located", "left_semi").drop("located")


def _verdict(members: DataFrame) -> DataFrame:
    return members.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("entry") == F.col("best.located")).alias("kept"),
        "digest",
        "located",
    )


def _clashing_digests(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Digests whose members have different texts: the smallest and the largest text of the group differ.

    Both are found per task before anything moves, so a group with very many copies sends few texts.
    """
    hits = members.where("group_size > 1").select("located", "digest").join(texts, "located")
    extremes = hits.groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high"))
    return extremes.where("low != high").select("digest")


def _parted(arrivals: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups by full text for documents whose digest did not tell them apart."""
    members = arrivals.join(texts, "located")
    groups = members.groupBy("digest", "plain").agg(F.count("*").alias("group_size"), F.min(_best()).alias("best"))
    return members.join(groups, ["digest", "plain"])
