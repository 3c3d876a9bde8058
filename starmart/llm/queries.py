"""Corpus jobs: each takes a SparkSession and the folder of the input tables, and returns its full result."""

from __future__ import annotations

import hashlib
import os
import secrets

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    chunked_bpe,
    line_rules,
    minhash,
    mixing,
    page_text,
    rendezvous,
    simhash,
    streaming_dedup,
    surrogates,
    toxicity,
    warc,
)
from starmart.llm.neighbours import Pairs, Row, compare_neighbours
from starmart.llm.shared import materialise, new_folder
from starmart.sources.tables import read_table

SHARDS = 24


def replace_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it, and how many finds were replaced.

    Surrogates repeat between runs that set starmart.surrogates.key to the same secret; else every run draws its own.
    """
    secret = spark.conf.get("starmart.surrogates.key", None) or secrets.token_hex(32)
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, secret)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, its slot there, and its shard once a 25th is added."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    placed = rendezvous.assign_shards(documents, "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mixture of one and a half times the corpus takes from each document, by source weight."""
    documents = read_table(spark, source_dir, "documents")
    sized = materialise(documents.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "sizes")
    taken = mixing.mix(sized, mixing.plan_mix(sized, mixing.source_targets(sized)))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash of four-word shingles and the group that up to four differing bits link it to."""
    groups = simhash.near_duplicates(read_table(spark, source_dir, "documents"), width=4, most=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as its WARC record has it, after writing all pages to archives and reading those back."""
    pages = read_table(spark, source_dir, "pages")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    folder = new_folder(spark, "warc")
    warc.write_archives(warc.mark_revisits(payloads), folder)
    records = warc.read_archives(spark, folder, payloads=False).where("is_last")
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
    )


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    documents = read_table(spark, source_dir, "documents")
    tokens = chunked_bpe.encode(F.col("text"), word_tokenizer(), ("n_tokens", "ids_sha256", "decoded_sha256"))
    return documents.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which one of those with the same text (white space aside) stays."""
    groups = streaming_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model sees in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The model fitted on labelled documents that are not held out."""
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, source_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = read_table(spark, source_dir, "documents")
    score = toxicity.score(F.col("text"), toxicity_model(spark, source_dir))
    scored = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of its edited text, how alike they and the next document are, and
    the smallest doc_id among the document's near duplicates.

    The edited text ends in the beginning of the next document instead of in its own last quarter.
    """

    def compare(pairs: Pairs) -> list[Row]:
        if not pairs:
            return []
        texts = [row["text"] or "" for row, _ in pairs]
        following = [near["text"] or "" for _, near in pairs]
        quarter = [len(text) // 4 for text in texts]
        edited = [text[: len(text) - n] + after[:n] for text, after, n in zip(texts, following, quarter)]
        # The neighbour mostly is the next pair's own row, whose fingerprint serves twice.
        apart = [i for i, (_, near) in enumerate(pairs) if i + 1 == len(pairs) or near is not pairs[i + 1][0]]
        own, changed = minhash.signatures(texts), minhash.signatures(edited)
        after = np.roll(own, -1, axis=0)
        after[apart] = minhash.signatures([following[i] for i in apart])
        near_edited, near_next = minhash.likeness(own, changed), minhash.likeness(own, after)
        return [
            {
                "doc_id": row["doc_id"],
                "n_chars": len(text),
                "edited_sha256": hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(),
                "fingerprint": own[i].tobytes().hex(),
                "edited_fingerprint": changed[i].tobytes().hex(),
                "near_edited": float(near_edited[i]),
                "near_next": float(near_next[i]),
            }
            for i, ((row, _), text, new) in enumerate(zip(pairs, texts, edited))
        ]

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    compared = compare_neighbours(documents, ["doc_id"], "text", compare, schema)
    groups = minhash.verified_near_duplicates(compared.select("doc_id", F.unhex("fingerprint").alias("fingerprint")), documents)
    groups = groups.select(F.lower(F.hex("fingerprint")).alias("fingerprint"), "component_id")
    return compared.join(groups, "fingerprint").select(*compared.columns, "component_id")


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without the frame it shares with the page next to it on its host."""

    def compare(pairs: Pairs) -> list[Row]:
        texts = [
            page_text.main_text(page_text.unpack(row["lines"]), near and page_text.unpack(near["lines"])) for row, near in pairs
        ]
        return [
            {"page_id": row["page_id"], "url": row["url"], "text": text, "n_chars": len(text)}
            for (row, _), text in zip(pairs, texts)
        ]

    address = r"^\w[\w+.-]*://([^/?#]*)([^?#]*)"
    pages = read_table(spark, source_dir, "pages").select(
        F.lower(F.regexp_extract("url", address, 1)).alias("host"),
        F.regexp_extract("url", address, 2).alias("path"),
        "page_id",
        "url",
        page_text.packed_lines(F.col("html")).alias("lines"),
    )
    schema = "page_id long, url string, text string, n_chars long"
    return compare_neighbours(pages, ["host", "path", "page_id"], "lines", compare, schema, group="host")


def judge_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether it stays once its bad lines are gone."""
    judged = line_rules.judge(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *line_rules.COUNTS, "base_failed", "kept")
