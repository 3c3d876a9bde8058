"""Archives read back as written; tokens equal to those of whole texts."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import chunked_bpe as B
from starmart.llm import warc as W

LONG = "ñ€x\r\n\r\n" * 700
PAGES = [
    (3, "http://a/3", LONG),
    (1, "http://a/1 b\r\nX: y", LONG),
    (2, None, "short"),
    (4, "http://a/4", "short"),
    (5, "http://a/5", ""),
    (6, "http://a/6", "\r\n\r\n" * 40),
    (7, "http://a/7", "\r\n" + "a" * 99 + "\r\n\r"),
    (-8, "http://a/8", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9),
    (9, "http://a/9", LONG),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('warc')}/archive"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, payload string").coalesce(2)
    W.write_archives(W.mark_revisits(pages), folder, segment_chars=64)
    return folder


def test_payloads_come_back_in_chunks(spark, archived):
    chunks = W.read_archives(spark, archived).withColumn("page_id", W.page_number(F.col("record_id"))).collect()
    stored = {i: p for i, _, p in PAGES if i not in (3, 9)}
    for page_id, payload in stored.items():
        rows = sorted((r for r in chunks if r.page_id == page_id), key=lambda r: r.chunk_no)
        assert b"".join(r.payload for r in rows) == payload.encode()
        assert [r.chunk_no for r in rows] == list(range(len(rows)))
        assert max(len(r.payload) for r in rows) <= 4 * 64
        assert [r.is_last for r in rows] == [False] * (len(rows) - 1) + [True]
        read = b""
        for row in rows:
            read += row.payload
            assert (row.payload_bytes, row.payload_digest) == (len(read), hashlib.sha256(read).hexdigest())


def test_repeated_payloads_refer_to_the_smallest_page(spark, archived):
    rows = W.read_archives(spark, archived, payloads=False).where("is_last").collect()
    named = {r.record_id: r for r in rows}
    assert len(rows) == len(PAGES)
    for page_id in (3, 9):
        row = named[f"<urn:page:{page_id}>"]
        assert (row.record_type, row.refers_to) == ("revisit", "<urn:page:1>")
        assert (row.payload_bytes, row.payload_digest) == (len(LONG.encode()), hashlib.sha256(LONG.encode()).hexdigest())
    assert {r.record_type for r in rows if r.record_id not in ("<urn:page:3>", "<urn:page:9>")} == {"response"}


def test_files_are_archives_with_stated_lengths(archived):
    for file in Path(archived).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert rest[length : length + 4] == b"\r\n\r\n"
            data = rest[length + 4 :]


def test_broken_archives_are_refused():
    good = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: a\r\nContent-Length: 19"
    assert list(W.parse_records(iter([good.encode(), b"HTTP/1.1 200 OK", b""])))[0]["payload_bytes"] == 0
    with pytest.raises(ValueError, match="ends within"):
        list(W.parse_records(iter([good.encode(), b"HTTP"])))


def test_no_pages_and_pages_without_id(spark, scratch):
    pages = spark.createDataFrame([(None, None, "x" * 200)] * 2, "page_id long, url string, payload string")
    for name, rows, count in (("two", pages, 2), ("none", pages.limit(0), 0)):
        W.write_archives(W.mark_revisits(rows), f"{scratch}/{name}")
        assert W.read_archives(spark, f"{scratch}/{name}").count() == count


@pytest.fixture(scope="module")
def tokenizer():
    return B.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def odd_texts():
    draw = random.Random(2)
    words = ["the", "It's", "WE'LL", "ñandú", "你好", "12345", "!?...", "<|endoftext|>", "x" * 900, "é", "ΣΑΣ", "a b"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "\n", "  ", "\t", ""]) for _ in range(n)) for n in (1, 5, 900, 2000)]
    return [None, "", " ", "\n\n", "a", " a ", "y" * 9000, ("z" * 3000 + " ") * 3, *texts, texts[-1] + " more", "more " + texts[-1]]


def test_tokens_equal_those_of_the_whole_text(tokenizer, monkeypatch):
    monkeypatch.setattr(B, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(B, "WORDS", 40)
    texts = odd_texts() * 2
    encoder = B.ChunkEncoder(tokenizer)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == whole
        assert encoder.decode(ids) == tokenizer.decode(whole, skip_special_tokens=False)


def test_shared_passages_are_cut_alike():
    draw = random.Random(4)
    passage = bytes(draw.choice(b"abcdefgh ") for _ in range(40_000))
    first, second = (set(B.chunks(start + passage)) for start in (b"", b"another beginning "))
    assert len(first) > 10
    assert len(first & second) >= len(first) - 1


def test_encoded_column(spark, tokenizer):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = spark.createDataFrame([("two words",), (None,)], "text string")
    rows = texts.select(B.encode(F.col("text"), path, ("n_tokens", "ids", "decoded")).alias("t")).select("t.*").collect()
    assert [(r.n_tokens, r.decoded) for r in rows] == [(2, "two</w> words</w>"), (0, "")]
    assert rows[0].ids == tokenizer.encode("two words", add_special_tokens=False).ids
