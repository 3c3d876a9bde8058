"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, source folder), works on all the documents the
stage before it kept, and returns the documents that go on. :func:`run` writes
every stage's result to the shared work folder and starts the next stage from
the written table, so work done is never repeated after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import chunked_bpe, mixing, simhash, streaming_dedup, toxicity
from starmart.llm.queries import toxicity_model, word_tokenizer
from starmart.llm.shared import materialise
from starmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below the border for toxic texts; null and empty texts stay unless most texts are toxic."""
    return docs.where(toxicity.score(F.col("text"), toxicity_model(spark, source_dir)) < toxicity.TOXIC_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return streaming_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; documents without a doc_id all stay."""
    groups = simhash.near_duplicates(docs, width=4, most=4)
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")) | F.isnull("doc_id"))
    stay = stay.select(F.col("doc_id").alias("_stays"))
    return docs.join(stay, F.col("doc_id").eqNullSafe(F.col("_stays")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sources in their target amounts; a document that the mixture takes twice appears twice."""
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    sized = materialise(sized, "sizes")
    plan = mixing.plan_mix(sized, mixing.source_targets(sized))
    return mixing.take(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document's token ids, with digests of them and of the text they decode to; a null text has none."""
    fields = "n_tokens", "ids", "ids_sha256", "decoded_sha256"
    tokens = chunked_bpe.encode(F.col("text"), word_tokenizer(), fields)
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
