"""Whitening: vectors turned and scaled so that their components are uncorrelated, with variance one.

The centred scatter matrix is factored by Cholesky's method, largest remaining diagonal entry
first. Rotations of pairs of the triangular factor's columns (one-sided Jacobi) then make all
columns orthogonal, without squaring the factor again, so small variances keep their digits. The
columns' squared lengths are the scatter's eigenvalues, and the columns brought to length one are
its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Whitening(NamedTuple):
    """``count`` vectors with sums ``total`` of each dimension; eigenvectors of their covariance as columns of
    ``components``, their ``variances`` by falling size, and the covariance's ``trace``."""

    count: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Whole numbers lose no digit before the division, however far from 0 they lie."""
        return (self.count * vectors - self.total) / max(self.count, 1)

    def whitened(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The first ``most`` components of vectors, each with variance one."""
        return self.centred(vectors) @ (self.components[:, :most] / np.sqrt(self.variances[:most]))


def rows_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    entries = vectors.flatten()
    return entries.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), len(entries) // max(len(vectors), 1))


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices ``part`` over all vectors; an empty matrix without vectors.

    Each task adds up its own; the tasks' sums are then added row by row of the matrix.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(rows_of(batch[column]))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "sums": pa.array([rows_of(rows["sums"].combine_chunks()).sum(axis=0)], pa.list_(pa.float64()))})

    schema = "row long, sums array<double>"
    found = vectors.select(column).mapInArrow(own, schema).groupBy("row").applyInArrow(add, schema).toArrow().sort_by("row")
    return rows_of(found["sums"].combine_chunks()) if len(found) else np.zeros((0, 0))


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor G of a symmetric matrix G G', with as many columns as its numerical rank.

    Its rows are lower triangular in the order in which they were chosen.
    """
    rest, size = matrix.diagonal().copy(), len(matrix)
    factor, chosen = np.zeros((size, size)), []
    least = size * np.finfo(float).eps * rest.max(initial=0)
    while len(chosen) < size and rest.max() > least:
        at, done = int(rest.argmax()), len(chosen)
        column = matrix[:, at] - factor[:, :done] @ factor[at, :done]
        column[chosen] = 0
        factor[:, done] = column / np.sqrt(rest[at])
        factor[at, done] = np.sqrt(rest[at])
        rest -= factor[:, done] ** 2
        chosen.append(at)
        rest[chosen] = -1
    return factor[:, : len(chosen)]


def orthogonal(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the longest comes first.

    In each round every column has another partner, as in a tournament, and all pairs turn at once.
    """
    turned = factor.copy()
    count = turned.shape[1]
    players = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            left, right = players[: len(players) // 2], players[: len(players) // 2 - 1 : -1]
            there = (left < count) & (right < count)
            left, right = left[there], right[there]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            off = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, off.max(initial=0))
            turn = off > 1e-16
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, left], turned[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            players[1:] = np.roll(players[1:], 1)
        if worst < 1e-15 * max(len(turned), 1):
            break
    return turned[:, np.argsort(-(turned**2).sum(axis=0), kind="stable")]


def fit(vectors: DataFrame, column: str = "vector") -> Whitening:
    """Learn the whitening of all ``vectors``, which have one length and only finite entries.

    Dimensions in which they don't differ, or differ only as others do, give no component.
    Only matrices as wide as a vector reach the driver.
    """
    sums = summed(vectors, column, lambda rows: np.vstack([rows.sum(axis=0), np.full(rows.shape[1], len(rows))]))
    if not sums.size:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    plain = Whitening(int(sums[1, 0]), sums[0], np.zeros((0, 0)), np.zeros(0), 0.0)

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = plain.centred(rows)
        return centred.T @ centred

    matrix = summed(vectors, column, scatter)
    turned = orthogonal(cholesky(matrix))
    lengths = np.sqrt((turned**2).sum(axis=0))
    return plain._replace(components=turned / lengths, variances=lengths**2 / plain.count, trace=float(matrix.trace() / plain.count))


def identity_error(vectors: DataFrame, model: Whitening, most: int, column: str = "vector") -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured on all of them."""
    most = min(most, len(model.variances))
    if not most:
        return 0.0
    sums = summed(vectors, column, lambda rows: np.vstack([model.whitened(rows, most).sum(axis=0)]))
    mean = sums[0] / model.count

    def scatter(rows: np.ndarray) -> np.ndarray:
        found = model.whitened(rows, most) - mean
        return found.T @ found

    return float(np.abs(summed(vectors, column, scatter) / model.count - np.eye(most)).max())


def with_whitened(vectors: DataFrame, model: Whitening, most: int, column: str = "vector", into: str = "whitened") -> DataFrame:
    """Add column ``into``, the first ``most`` whitened components of each vector, in place of any column of that name."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten(own: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.whitened(rows_of(own), most)), pa.list_(pa.float64()))

    return vectors.withColumn(into, F.arrow_udf(whiten, "array<double>")(column))
