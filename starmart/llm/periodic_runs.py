"""Stretches of text that repeat the same words over and over, found with a dictionary of basic factors.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal), at least two periods long, that no neighbouring word extends.

Factors, stretches of words of one length, are named by number: equal ones get
the same name. Names for a length of 2L come from pairs of names for L, so the
lengths are the powers of two; factors that occur once in a text are left out
from then on, which is most of an ordinary text. A run of period p with
L <= p < 2L starts with a factor of length L that occurs again p words later.
Occurrences at most L/2 apart form arithmetic progressions, whose distances
are again progressions: each distance from L to 2L is proposed once as a
period. Proposed periods are extended to both sides, and of several periods
for one stretch the smallest stays.

Many texts are handled at once as one array of word numbers, with a number of
its own between texts. Memory grows with the longest text, not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest run that counts, in words.
MIN_LENGTH = 12
# Bytes of text handled at once; a longer text is handled by itself.
BATCH_BYTES = 2_000_000
FIRST_STEP = 32

RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _name(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for equal keys, and which keys occur more than once."""
    _, names, times = np.unique(keys, return_inverse=True, return_counts=True)
    return names, times[names] > 1


def proposals(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(period, position) pairs such that a factor at the position occurs again one period later.

    ``words`` numbers the words, ``text`` says which text each belongs to. Sorted; of
    neighbouring positions with one period only the first is given.
    """
    size = len(words)
    names, repeated = _name(text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
    at = np.flatnonzero(repeated)
    names = names[repeated]
    found = [np.empty(0, np.int64)]
    length = 1
    while len(at):
        period, position = _distances(names, at, length)
        found.append(period * size + position)
        dense = np.full(size + length, -1, np.int64)
        dense[at] = names
        following = dense[at + length]
        names, at = names[following >= 0] * size + following[following >= 0], at[following >= 0]
        names, repeated = _name(names)
        names, at = names[repeated], at[repeated]
        length *= 2
    keys = np.unique(np.concatenate(found))
    first = np.ones(len(keys), bool)
    first[1:] = np.diff(keys) != 1
    return np.stack(np.divmod(keys[first], size), axis=1)


def _distances(names: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``length`` to twice that between equal factors of different progressions, with a position each."""
    order = np.argsort(names, kind="stable")
    names, at = names[order], at[order]
    gap = np.diff(at)
    joined = (names[1:] == names[:-1]) & (2 * gap <= length)
    start = np.flatnonzero(np.concatenate([[True], ~joined]))
    end = np.concatenate([start[1:], [len(at)]]) - 1
    step = np.where(end > start, np.append(gap, 0)[start], 0)
    count = end - start + 1
    periods, positions = [], []
    # More than length/2 lies between progressions, so the fourth is out of reach.
    for ahead in (1, 2, 3):
        one, two = np.arange(len(start) - ahead), np.arange(ahead, len(start))
        near = at[start[two]] - at[end[one]]
        close = (names[start[one]] == names[start[two]]) & (near < 2 * length) & (at[end[two]] - at[start[one]] >= length)
        one, two, near = one[close], two[close], near[close]
        by = np.maximum(step[one], step[two])
        many = np.where(by > 0, np.minimum(count[one] + count[two] - 1, (2 * length - near) // np.maximum(by, 1) + 1), 1)
        turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        one, by, near = np.repeat(one, many), np.repeat(by, many), np.repeat(near, many)
        period = near + by * turn
        position = at[end[one]] - by * np.minimum(turn, count[one] - 1)
        fits = (period >= length) & (period < 2 * length)
        periods.append(period[fits])
        positions.append(position[fits])
    return np.concatenate(periods), np.concatenate(positions)


def _equal_words(one: np.ndarray, two: np.ndarray) -> int:
    """How many words two arrays have in common from their beginning on."""
    size, done, step = min(len(one), len(two)), 0, FIRST_STEP
    while done < size:
        different = one[done : done + step][: size - done] != two[done : done + step][: size - done]
        if different.any():
            return done + int(different.argmax())
        done += step
        step *= 4
    return size


def find_runs(words: np.ndarray, text: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    runs: dict[tuple[int, int], int] = {}
    last_period = covered = -1
    for period, position in proposals(words, text).tolist():
        if period == last_period and position < covered:
            continue
        after = _equal_words(words[position:], words[position + period :])
        before = _equal_words(words[:position][::-1], words[: position + period][::-1])
        last_period, covered = period, position + after
        length = before + after + period
        if length >= max(min_length, 2 * period):
            runs.setdefault((position - before, length), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def _of_texts(texts: list[list[bytes]]) -> Iterator[dict]:
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) + 1 for words in texts])
    starts = np.cumsum(sizes) - sizes
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in (*words, b"")), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    # The empty word after each text becomes a number that occurs nowhere else.
    coded[starts + sizes - 1] = len(numbers) + np.arange(len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(coded, owner):
        of = owner[start]
        found[of].append((start - int(starts[of]), length, period))
    for words, runs in zip(texts, found):
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        left = [w for w, times in zip(words, np.cumsum(dropped).tolist()) if not times] if runs else words
        runs_out = [{"start": s, "length": n, "period": p} for s, n, p in runs]
        yield {"runs": runs_out, "collapsed": b" ".join(left).decode("utf-8", "replace")}


def _repeated(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: list[dict] = []
        waiting: list[list[bytes]] = []
        size = 0
        for text in batch:
            data = (text or "").encode("utf-8", "replace")
            if size + len(data) > BATCH_BYTES and waiting:
                rows += _of_texts(waiting)
                waiting, size = [], 0
            waiting.append(data.split())
            size += len(data)
        rows += _of_texts(waiting) if waiting else []
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


def repeated_runs(text: Column) -> Column:
    """A struct of ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    Words are parted by ASCII white space and numbered from 0. Runs have at
    least 12 words and two periods. ``collapsed`` is the text with one space
    between words and without the words that any run has after its first
    period. Null and empty texts have no runs and collapse to the empty text.
    """
    return F.pandas_udf(_repeated, RESULT)(text)
