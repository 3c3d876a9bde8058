"""Byte-pair encoding that reuses the tokens of text chunks it has met before.

A rolling hash over the last bytes decides where a text is cut, so a passage
gets the same cuts in every document it occurs in, whatever stands before it.
A chunk's inside, from its first to its last white space, is encoded once and
then looked up. What is left at a cut is the end of one chunk and the start of
the next; that join is encoded anew and reaches over further chunks until white
space bounds it on both sides. From there on its tokens agree with those of the
whole text, because this kind of tokenizer (see :func:`load_tokenizer`) never
forms a token across white space.

Every worker process keeps its own chunks and words, within fixed limits, so
memory does not grow with the corpus and no text is shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW_STEPS = 4  # the hash covers 2**4 bytes
CUT_EVERY = 1024  # bytes between cuts, on average
BASE = np.uint32(0x9E3779B1)
CUT_MASK = np.uint32((CUT_EVERY - 1) << 12)
# Limits of what a worker remembers, and bytes of text whose new words are encoded in one call.
CHUNK_BYTES = 4_000_000
WORDS = 400_000
BATCH_BYTES = 1_000_000

# What a text's tokens can be returned as: type, and value from encoder and ids (little-endian 32-bit numbers).
FIELDS = {
    "n_tokens": ("long", lambda encoder, ids: len(ids) // 4),
    "ids": ("array<int>", lambda encoder, ids: np.frombuffer(ids, "<i4")),
    "decoded": ("string", lambda encoder, ids: encoder.decode(ids)),
    "ids_sha256": ("string", lambda encoder, ids: hashlib.sha256(ids).hexdigest()),
    "decoded_sha256": ("string", lambda encoder, ids: hashlib.sha256(encoder.decode(ids).encode()).hexdigest()),
}


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file of the tokenizers library, without truncation and padding.

    It must drop white space and split on it, so that a text's tokens are those
    of its words, and decode by joining tokens with spaces. It uses one thread,
    since every Spark task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apart = [i for word in ("one", "two,", "3") for i in tokenizer.encode(word, add_special_tokens=False).ids]
    if tokenizer.encode("one \n two,\t3 ", add_special_tokens=False).ids != apart or tokenizer.decoder is not None:
        raise ValueError(f"{path} is not a tokenizer that splits on white space and decodes to spaced tokens")
    return tokenizer


def cut_points(data: bytes) -> np.ndarray:
    """Byte positions at which a text is cut, from a rolling hash of the 16 bytes before each."""
    rolling = np.frombuffer(data, np.uint8).astype(np.uint32)
    factor = BASE
    for step in range(WINDOW_STEPS):
        if len(rolling) <= 1 << step:
            return np.empty(0, np.int64)
        rolling = rolling[: -(1 << step)] * factor + rolling[1 << step :]
        factor = np.uint32(int(factor) ** 2 & 0xFFFFFFFF)
    return np.flatnonzero((rolling & CUT_MASK) == 0) + (1 << WINDOW_STEPS)


def chunks(data: bytes) -> list[bytes]:
    """The text between its cuts."""
    ends = [*cut_points(data).tolist(), len(data)]
    return [data[a:b] for a, b in zip([0, *ends], ends)]


class ChunkEncoder:
    """Encodes whole texts, remembering chunks and the words they are made of."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        names = {number: name for name, number in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.token = [names.get(i, "") for i in range(max(names) + 1)]
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The token ids of every text; null counts as empty."""
        waiting: list[list[bytes]] = []
        size = 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            waiting.append(chunks(data))
            size += len(data)
            if size > BATCH_BYTES:
                yield from self._encode_all(waiting)
                waiting, size = [], 0
        yield from self._encode_all(waiting)

    def _encode_all(self, cut_texts: list[list[bytes]]) -> Iterator[bytes]:
        """Encode the new words of all texts in one call, then put every text together."""
        unseen = (text for text in cut_texts if any(chunk not in self.chunks for chunk in text))
        self._learn({word for text in unseen for word in b"".join(text).split()})
        yield from map(self._assemble, cut_texts)

    def _assemble(self, text: list[bytes]) -> bytes:
        parts: list[bytes] = []
        join = b""
        for chunk in text:
            first, last = outer_spaces(chunk)
            if first < 0:
                join += chunk
                continue
            if join or first:
                parts.append(self._tokens([join + chunk[:first]]))
            inside = self.chunks.get(chunk)
            if inside is None:
                inside = self._tokens(chunk[first:last].split())
                self._remember(chunk, inside)
            parts.append(inside)
            join = chunk[last + 1 :]
        if join:
            parts.append(self._tokens([join]))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text that token ids stand for."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _remember(self, chunk: bytes, encoded: bytes) -> None:
        if self.chunk_bytes > CHUNK_BYTES:
            self.chunks.clear()
            self.chunk_bytes = 0
        self.chunks[chunk] = encoded
        self.chunk_bytes += len(chunk)

    def _learn(self, words: set[bytes]) -> None:
        if len(self.words) > WORDS:
            self.words.clear()
        new = list(words.difference(self.words))
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        for word, tokens in zip(new, encoded):
            self.words[word] = struct.pack(f"<{len(tokens.ids)}I", *tokens.ids)

    def _tokens(self, words: list[bytes]) -> bytes:
        known = self.words
        if any(word not in known for word in words):
            self._learn(set(words))
        return b"".join([known[word] for word in words])


@functools.lru_cache(maxsize=1)
def worker_encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer file, which later tasks find with all it remembers."""
    return ChunkEncoder(load_tokenizer(path))


def outer_spaces(chunk: bytes) -> tuple[int, int]:
    """Positions of the first and the last ASCII white space of a chunk, or -1 twice."""
    words = chunk.split(None, 1)
    if not words:
        return (0, len(chunk) - 1) if chunk else (-1, -1)
    first = 0 if chunk[:1].isspace() else len(words[0])
    if first == len(chunk):
        return -1, -1
    return first, len(chunk) - 1 if chunk[-1:].isspace() else len(chunk) - len(chunk.rsplit(None, 1)[-1]) - 1


def encode(text: Column, tokenizer_path: str, fields: Sequence[str] = ("ids", "decoded")) -> Column:
    """A struct with the chosen ``fields`` of every whole text; null texts count as empty.

    ids are the tokens, decoded the text they decode to; n_tokens, ids_sha256
    and decoded_sha256 sum them up where the tokens themselves need not be moved.
    """

    @F.pandas_udf(", ".join(f"{name} {FIELDS[name][0]}" for name in fields))
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                ids = encoder.encode(batch.iloc[start : start + 1000])
                rows = [[FIELDS[name][1](encoder, of_text) for name in fields] for of_text in ids]
                yield pd.DataFrame(rows, columns=list(fields))

    return encoded(text)
