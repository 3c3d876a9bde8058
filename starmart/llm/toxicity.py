"""Toxicity scores from a bag of subwords: n-gram embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage of eight
words the mean of its words, and a softmax over two classes reads the
passage's vector. Vectors and softmax are trained together, so a misspelling
that was never seen still shares most n-grams, and their vectors, with the word
it stands for.

Passages cover the whole text, and their most toxic thirtieth decides: a text is
as toxic as the mildest passage in it, which is the worst passage of a short
text. With the worst one alone, long texts would be accused for their length.

Labels speak of texts, not of passages. Training therefore starts with every
passage of a toxic text marked toxic, and then once more with only those marked
that the first model finds most toxic in their text.

The softmax is linear and so are both means: once training is over, each
n-gram adds one number to the difference between the classes. Scoring keeps
those numbers only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 4
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 8
# One passage in so many must be toxic for a text to count as toxic.
PASSAGES_PER_TOXIC = 30
STEPS = 60
RATE = 0.05
DECAY = 1e-4
# Factor between a passage's mean word and the softmax; it only sets the pace of training.
SCALE = 10.0
# Words count for training from this many different texts on.
MIN_TEXTS = 3
# One text in so many is kept from training and sets the border between the classes.
CALIBRATE_EVERY = 4
# Most labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 600
# Words whose numbers a worker keeps.
REMEMBERED_WORDS = 300_000
# Characters of text whose new words are looked up in one go.
BATCH_CHARS = 1_000_000
NO_LETTER = re.compile(r"[^\w\n]|[\d_]")
FRAME = ord("\n")
# Texts count as toxic from this score on.
TOXIC_FROM = 0.7


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words, and which word each belongs to.

    Only letters count, in lower case. Line ends frame every word; n-grams are
    taken over bytes, and those that reach beyond a frame are left out.
    """
    text = NO_LETTER.sub("", "\n".join(words).lower()).encode("utf-8", "replace")
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    frames = np.cumsum(data == FRAME)
    owners, buckets = [], []
    for n in GRAMS:
        if len(data) < n:
            continue
        hashed = np.full(len(data) - n + 1, n, np.uint32)
        for k in range(n):
            hashed = hashed * np.uint32(0x01000193) + data[k : len(data) - n + 1 + k]
        first = frames[: len(hashed)]
        inside = np.flatnonzero(frames[n - 2 : n - 2 + len(hashed)] == first)
        owners.append(first[inside] - 1)
        buckets.append((hashed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(owners or [np.zeros(0, int)]), np.concatenate(buckets or [np.zeros(0, int)])


def word_effects(words: list[str], effect: np.ndarray) -> np.ndarray:
    """The mean effect of each word's n-grams; 0 for words without letters."""
    owner, bucket = subwords(words)
    return np.bincount(owner, effect[bucket], len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to a passage's margin, and how a text's margin becomes a probability."""

    effect: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: Sequence[str | None], known: dict[str, float] | None = None) -> Iterator[float]:
        """The margin of the passage that decides each text; ``known`` remembers words between calls."""
        known = {} if known is None else known
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append((text or "").split())
            size += len(text or "")
            if size > BATCH_CHARS:
                yield from self._of_words(waiting, known)
                waiting, size = [], 0
        yield from self._of_words(waiting, known)

    def _of_words(self, texts: list[list[str]], known: dict[str, float]) -> Iterator[float]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({word for words in texts for word in words}.difference(known))
        known.update(zip(new, word_effects(new, self.effect).tolist()))
        for words in texts:
            effects = np.array([known[word] for word in words])
            sums = np.add.reduceat(effects, range(0, len(words), PASSAGE_WORDS)) if words else np.zeros(1)
            worst = -(-len(sums) // PASSAGES_PER_TOXIC)
            yield SCALE / PASSAGE_WORDS * float(np.partition(sums, -worst)[-worst])

    def probability(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * margin, -60, 60))))


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1)


def _train_passages(words: list[str], passage: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Train vectors and softmax jointly with Adam, all passages in every step and both classes weighing the same.

    ``passage`` and ``word`` pair up passages with the numbers of their words.
    Returns what each n-gram bucket adds to the margin.
    """
    owner, bucket = subwords(words)
    used, gram = np.unique(bucket, return_inverse=True)
    part = 1 / np.bincount(owner, minlength=len(words))[owner][:, None]
    draw = np.random.default_rng(7)
    vectors = draw.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax = np.vstack([draw.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros((1, 2))])
    truth = np.stack([1 - toxic, toxic], axis=1)
    weight = (truth / truth.sum(axis=0) / 2).sum(axis=1, keepdims=True)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
    pace = SCALE / PASSAGE_WORDS
    for step in range(1, STEPS + 1):
        of_word = _sums(owner, vectors[gram] * part, len(words))
        read = np.hstack([pace * _sums(passage, of_word[word], len(toxic)), np.ones((len(toxic), 1))])
        odds = np.exp(read @ softmax - (read @ softmax).max(axis=1, keepdims=True))
        wrong = (odds / odds.sum(axis=1, keepdims=True) - truth) * weight
        to_word = _sums(word, (pace * wrong @ softmax[:-1].T)[passage], len(words))
        slopes = _sums(gram, to_word[owner] * part, len(used)) + DECAY * vectors, read.T @ wrong + DECAY * softmax
        for value, slope, moment in zip((vectors, softmax), slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            value -= RATE * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    effect = np.zeros(BUCKETS)
    effect[used] = vectors @ (softmax[:-1, 1] - softmax[:-1, 0])
    return effect


def fit(texts: list[str | None], labels: list[int], toxic_share: float | None = None) -> ToxicityModel:
    """A model from texts and their labels; ``toxic_share`` says how common toxic texts are where it is used.

    Too few texts of either class to learn from give a model that answers with that share for every text.
    """
    toxic = np.array(labels, np.float64)
    share = float(np.clip(toxic.mean() if toxic_share is None and len(toxic) else toxic_share or 0.0, 1e-3, 1 - 1e-3))
    constant = ToxicityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    order = np.argsort(toxic, kind="stable")
    calibrate = np.zeros(len(toxic), bool)
    calibrate[order[::CALIBRATE_EVERY]] = True
    words_of = [NO_LETTER.sub("", "\n".join((text or "").lower().split())).split("\n") for text in texts]
    seen = Counter(w for words in {tuple(words) for words in words_of} for w in set(words))
    number = {w: i for i, w in enumerate(w for w, n in seen.items() if w and n >= MIN_TEXTS)}
    rows = [
        (doc, at // PASSAGE_WORDS, number[w])
        for doc in np.flatnonzero(~calibrate)
        for at, w in enumerate(words_of[doc])
        if w in number
    ]
    if not rows or min(toxic[calibrate].sum(), (1 - toxic[calibrate]).sum()) == 0 or len(set(toxic[[r[0] for r in rows]])) < 2:
        return constant
    doc, place, word = np.array(rows).T
    passages, passage = np.unique(doc * (place.max() + 1) + place, return_inverse=True)
    doc_of = passages // (place.max() + 1)
    words = list(number)
    marked = toxic[doc_of]
    effect = _train_passages(words, passage, word, marked)
    margins = np.bincount(passage, word_effects(words, effect)[word], len(passages))
    worst = np.full(len(toxic), -np.inf)
    np.maximum.at(worst, doc_of, margins)
    marked = marked * (margins >= worst[doc_of] / 2)
    model = ToxicityModel(_train_passages(words, passage, word, marked))
    margins = model.margins([text for text, chosen in zip(texts, calibrate) if chosen])
    return _calibrated(model, np.array(list(margins)), toxic[calibrate], share)


def _calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray, share: float) -> ToxicityModel:
    """Set the offset so that the margin which parts the classes with the fewest errors gets ``TOXIC_FROM``.

    Errors count as often as they would occur with toxic texts at their real share.
    """
    order = np.argsort(margins)
    margins, toxic = margins[order], toxic[order]
    missed = np.r_[0, np.cumsum(toxic)] * share / toxic.sum()
    accused = (1 - share) - np.r_[0, np.cumsum(1 - toxic)] * (1 - share) / (1 - toxic).sum()
    best = np.flatnonzero(np.isclose(missed + accused, (missed + accused).min()))
    ends = np.r_[margins[0] - 1, margins, margins[-1] + 1]
    border = (ends[best[0]] + ends[best[-1] + 1]) / 2
    return ToxicityModel(model.effect, 1.0, float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - border))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on the texts of up to ``per_class`` labels (doc_id, toxic) of each class, picked by a hash of doc_id.

    The picked labels are few by that limit, so they go to the documents instead of the other way round.
    """
    mixed = F.xxhash64(F.col("doc_id"), F.lit("toxicity"))
    picked = [labels.where(F.col("toxic") == c).orderBy(mixed, "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]).select("doc_id", "toxic"))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").collect()
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit([r.text for r in rows], [r.toxic for r in rows], share)


def score(text: Column, model: ToxicityModel) -> Column:
    """The probability that the whole ``text`` is toxic; null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pd.Series([model.probability(m) for m in model.margins(batch, known)], dtype="float64")

    return scored(text)
