"""Whitening of embedding vectors: uncorrelated components of unit variance.

Two passes over the vectors give their sums and the scatter around the mean,
both added up within tasks and then cell by cell. What is left is as small as
one square of the dimension and is solved on the driver: a Cholesky
factorisation with pivoting turns the scatter into a triangular factor,
however many of its directions are empty, and one-sided Jacobi rotations make
the factor's columns orthogonal. Their squared lengths are the eigenvalues,
their directions the components; the scatter's condition is never squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Variance, as a share of the largest on the diagonal, below which a direction counts as empty.
EMPTY = 1e-13


@dataclass
class Whitening:
    """What :func:`fit_whitening` learns: ``n`` vectors with these ``sums``; components are columns, largest variance first."""

    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array([s / self.n for s in self.sums])) @ self.components / np.sqrt(self.variances)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows of ``df`` whose vector is complete: no null, no entry that is null or not finite, and the usual length.

    The usual length is that of most such vectors; of several, the greatest.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = df.where(F.col(vector).isNotNull() & ~F.exists(vector, bad) & (F.size(vector) > 0))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (usual["size"] if usual else 0))


def fit_whitening(df: DataFrame, vector: str, components: int = 32) -> Whitening | None:
    """Learn from all vectors of ``df``, which have one length and no nulls; None if there are none.

    Vectors of whole numbers are summed exactly. Directions in which the vectors don't vary are no components, so there may be fewer than ``components``.
    """
    whole = df.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    with_ones = _total(df, vector, lambda x: np.append(x.sum(axis=0), len(x)).astype(x.dtype), "long" if whole else "double")
    if with_ones is None:
        return None
    *sums, n = with_ones.tolist()
    covariance = _covariance(df, vector, lambda x: x, np.array([s / n for s in sums]), int(n))
    directions, variances = principal_components(covariance)
    return Whitening(int(n), sums, directions[:, :components], variances[:components], float(np.trace(covariance)))


def identity_error(df: DataFrame, vector: str, model: Whitening) -> float:
    """The largest entry, in size, by which the covariance of the whitened vectors differs from the identity."""
    k = len(model.variances)
    mean = _total(df, vector, lambda x: model.apply(x).sum(axis=0), "double") / model.n if k else np.zeros(0)
    return float(np.abs(_covariance(df, vector, model.apply, mean, model.n) - np.eye(k)).max(initial=0.0)) if k else 0.0


def whiten(df: DataFrame, vector: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``df`` with the array ``name``: each vector's components, scaled to unit variance."""
    schema = T.StructType([*df.drop(name).schema, T.StructField(name, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = model.apply(_matrix(batch.column(vector)))
            flat = pa.ListArray.from_arrays(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1], made.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), flat], schema.names)

    return df.drop(name).mapInArrow(run, schema)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues of a covariance matrix, largest first, without the empty directions."""
    factor = pivoted_cholesky(covariance)
    rotated = orthogonal_columns(factor)
    variances = (rotated**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    return rotated[:, order] / np.sqrt(variances[order]), variances[order]


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == a`` and one column for each direction that ``a`` varies in.

    The largest variance left is taken next. Rows keep their places, so ``L``
    is triangular only after sorting them by the order in which they were taken.
    """
    left, columns = np.array(a, float), []
    limit = EMPTY * max(left.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(left) and left.diagonal().max() > limit:
        at = int(left.diagonal().argmax())
        column = left[:, at] / np.sqrt(left[at, at])
        left -= np.outer(column, column)
        left[at, :] = left[:, at] = 0.0  # exactly, where rounding leaves a rest
        columns.append(column)
    return np.array(columns).T if columns else np.zeros((len(left), 0))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by one-sided Jacobi steps.

    All columns are paired up at once, as in a round-robin tournament, so that
    each step rotates every pair of one round.
    """
    a = factor.copy()
    players = list(range(a.shape[1]))
    if len(players) < 2:
        return a
    if len(players) % 2:
        players.append(-1)  # whoever meets this one rests
    half = len(players) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            pairs = [(p, q) for p, q in zip(players[:half], players[:half - 1:-1]) if p >= 0 and q >= 0]
            p, q = np.array(pairs).T
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            worst = max(worst, float((np.abs(xy) / np.sqrt(xx * yy)).max()))
            turn = xy != 0
            zeta = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1), 0.0)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            c = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            players = [players[0], players[-1], *players[1:-1]]
        if worst < 1e-15:
            break
    return a


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def _covariance(df: DataFrame, vector: str, of: Callable[[np.ndarray], np.ndarray], mean: np.ndarray, n: int) -> np.ndarray:
    def scatter(x: np.ndarray) -> np.ndarray:
        centred = of(x) - mean
        return (centred.T @ centred).ravel()

    return _total(df, vector, scatter, "double").reshape(len(mean), len(mean)) / n


def _total(df: DataFrame, vector: str, of: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray | None:
    """The sum of ``of`` over blocks of vectors, added up in each task and then cell by cell over all; None without vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = df.select(vector).mapInArrow(run, f"cell int, value {number}").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([c["value"] for c in cells]) if cells else None
