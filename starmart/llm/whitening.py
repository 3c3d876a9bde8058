"""Whitening of embeddings: leading principal components, found by slicing the spectrum, scaled to variance one.

Vectors are compared in whole numbers (see :func:`fixed_point`), so their sums
are exact and do not depend on partitions. Spark sums up the vectors and then
their centred products; only the covariance, whose size is that of a vector
squared, reaches the driver.

Leading eigenvalues are found one by one. The signs of an LDLᵀ factorisation
of the covariance minus a shift tell how many eigenvalues lie above the shift;
halving an interval isolates the wanted one. Rayleigh quotient iteration then
converges to it, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of the largest off-diagonal entry from which a diagonal entry may be the pivot (Bunch and Parlett).
PIVOT_SHARE = (1 + 17**0.5) / 8
# Eigenvalues nearer to each other than this share of the largest count as equal.
SAME = 1e-13
# Greatest deviation that fits a long.
MOST = 2.0**63 - 2.0**11


def fixed_point(vector: Column, scale: float) -> Column:
    """``vector`` times ``scale`` in whole numbers, rounded down; null for null vectors and those with null or infinite entries."""
    unfit = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~unfit, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        one = int(size.diagonal().argmax())
        largest = size[one, one]
        np.fill_diagonal(size, 0)
        pair = np.unravel_index(int(size.argmax()), size.shape)
        if largest == size[pair] == 0:
            break
        # A pair of pivots chosen over a small diagonal has one positive and one negative eigenvalue.
        pivot = [one] if largest >= PIVOT_SHARE * size[pair] else list(pair)
        above += int(rest[one, one] > 0) if len(pivot) == 1 else 1
        stay = np.delete(np.arange(len(rest)), pivot)
        edge = rest[np.ix_(stay, pivot)]
        rest = rest[np.ix_(stay, stay)] - edge @ np.linalg.solve(rest[np.ix_(pivot, pivot)], edge.T)
    return above


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows; those that are zero up to rounding are left out."""
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values: list[float] = []
    vectors = np.empty((0, len(matrix)))
    counts = {size * 1.01: 0, 0.0: len(matrix)}
    draw = np.random.default_rng(0)
    for number in range(1, min(most, len(matrix)) + 1):
        tolerance = SAME * size
        if size == 0 or count_above(matrix, len(matrix) * tolerance) < number:
            break
        while True:
            low = max(shift for shift, above in counts.items() if above >= number)
            high = min(shift for shift, above in counts.items() if above < number)
            if (counts[low] == number and counts[high] == number - 1) or high - low <= tolerance:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, draw.normal(size=len(matrix)), tolerance)
                margin = 10 * tolerance
                certain = count_above(matrix, value + margin) < number <= count_above(matrix, value - margin)
                if certain or high - low <= tolerance:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, vector: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to those already found."""
    identity = np.eye(len(matrix))
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + tolerance / 10) * identity, vector)
        vector = vector / np.abs(vector).max()
        vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= tolerance / 10:
            break
        # The first steps keep the shift, so that the iteration stays with the eigenvalue next to it.
        if step >= 3:
            shift = value
    return value, vector


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of vectors, their sums, and the components as rows with variances and shares."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def width(self) -> int:
        return len(self.sums)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each scaled to variance one."""
        return (self.n * vectors - self.sums) / self.n @ (self.components / np.sqrt(self.variances)[:, None]).T


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of each batch as matrices, one for each width."""
    for batch in batches:
        column = batch.column(0)
        widths = np.diff(column.offsets.to_numpy())
        flat = column.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(widths, widths)
        for width in np.unique(widths):
            yield flat[owner == width].reshape(-1, width) if width else np.empty((int((widths == 0).sum()), 0))


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """``measure`` (a matrix for each block of vectors) summed over all vectors: rows width, i, j, value."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for block in _arrays(batches):
            part = measure(block)
            width = block.shape[1]
            totals[width] = totals[width] + part if width in totals else part
        for width, total in totals.items():
            i, j = np.indices(total.shape)
            columns = [np.full(total.size, width), i.ravel(), j.ravel(), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["width", "i", "j", "value"])

    parts = vectors.mapInArrow(task, f"width long, i long, j long, value {kind}")
    return parts.groupBy("width", "i", "j").agg(F.sum("value").alias("value")).collect()


def _matrix(rows: list, shape: tuple[int, int], kind: type) -> np.ndarray:
    matrix = np.zeros(shape, kind)
    for row in rows:
        matrix[row["i"], row["j"]] = row["value"]
    return matrix


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """The whitening of a column of whole-number vectors; None without any vector.

    Null vectors are left out, and so are those of another width than most (of
    the larger width at a tie). Components without variance cannot be scaled and
    are left out, so there may be fewer than asked for.
    """
    present = vectors.where(F.col(column).isNotNull()).select(column)
    counted = _summed(present, lambda block: np.vstack([np.full(block.shape[1] + 1, len(block)), [*block.sum(axis=0), 0]]).astype(np.int64), "long")
    numbers = {row["width"]: row["value"] for row in counted if row["i"] == row["j"] == 0}
    if not numbers:
        return None
    width = max(numbers, key=lambda w: (numbers[w], w))
    n = int(numbers[width])
    sums = _matrix([row for row in counted if row["width"] == width], (2, width + 1), np.int64)[1, :width]
    middle = np.rint(sums / n)
    fitting = present.where(F.size(column) == width)

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - middle
        return centred.T @ centred

    # What the rounded centre leaves over is below one half and taken off exactly.
    left = (sums - n * middle.astype(np.int64)) / n
    covariance = _matrix(_summed(fitting, products, "double"), (width, width), float) / n - np.outer(left, left)
    variances, found = leading_eigenvectors(covariance, components)
    return Whitening(n, sums, found, variances, variances / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, column: str, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    fitting = vectors.where(F.size(column) == whitening.width).select(column)

    def products(block: np.ndarray) -> np.ndarray:
        white = np.hstack([whitening.apply(block), np.ones((len(block), 1))])
        return white.T @ white

    size = len(whitening.variances)
    sums = _matrix(_summed(fitting, products, "double"), (size + 1, size + 1), float) / whitening.n
    covariance = sums[:size, :size] - np.outer(sums[size, :size], sums[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(vector: Column, whitening: Whitening) -> Column:
    """A struct of ``whitened`` (one number for each component) and ``deviation``.

    The deviation is the sum of (n·x - sum)² over all dimensions, a whole
    number; it is null where it does not fit a long. Null for null vectors and
    those of another width.
    """

    def whitened(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = np.array([v is not None and len(v) == whitening.width for v in batch], bool)
            block = np.stack(batch[fits].to_list()) if fits.any() else np.empty((0, whitening.width), np.int64)
            far = whitening.n * block - whitening.sums
            exact = np.square(far.astype(float)).sum(axis=1) < MOST
            deviation = [int(d) if ok else None for d, ok in zip(np.square(far).sum(axis=1), exact)]
            rows = pd.DataFrame({"whitened": [None] * len(batch), "deviation": pd.Series([None] * len(batch), dtype="Int64")})
            rows.loc[fits, "whitened"] = pd.Series(list(whitening.apply(block)), index=rows.index[fits])
            rows.loc[fits, "deviation"] = pd.array(deviation, "Int64")
            yield rows

    return F.pandas_udf(whitened, "whitened array<double>, deviation long")(vector)
