"""Whitening: embeddings along their principal components, each with variance 1.

The vectors are whole numbers (``vectors.fixed_point``).  Their sums are then
exact, and each vector is centred as ``n * x - sum`` without rounding before
anything is multiplied.  A large common offset therefore costs no precision.

Spark adds up the scatter of all distinct vectors.  What is left is one square
matrix of the vectors' size, whatever the number of rows.  It is factored by
Cholesky with pivots, and the columns of the triangular factor are rotated in
pairs until they are at right angles (one-sided Jacobi).  Their squared norms are
the eigenvalues, and small ones are as exact as large ones.

Vectors of different sizes have a whitening each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, record_batch
from wordsift.llm.vectors import by_size

COMPONENTS = 16
EPS = float(np.finfo(float).eps)
# Sweeps over all pairs of columns; about six are enough in practice.
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """For vectors of one size: the components as rows, their eigenvalues and the variance of all dimensions together."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float = 0.0

    def off_centre(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.off_centre(x) / self.n @ self.axes.T / np.sqrt(self.eigenvalues)


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a covariance matrix; each column starts at the dimension with most variance left.

    A dimension that the columns so far explain up to rounding gets no column.
    """
    left = matrix.diagonal().copy()
    noise = left * 10 * len(left) * EPS
    factor, done = np.zeros((len(left), 0)), []
    while True:
        left[left <= noise] = 0
        if not left.any():
            return factor
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[done] = 0
        column[pivot] = np.sqrt(left[pivot])
        done.append(pivot)
        left -= column * column
        left[done] = 0
        factor = np.column_stack([factor, column])


def principal_axes(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, largest first, and their unit vectors as rows.

    Each step rotates disjoint pairs of columns; all pairs have met after one sweep.
    """
    u = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(u.shape[1])
    half = len(order) // 2
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[:half], order[half:][::-1]
            x, y = u[:, a], u[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            skew = np.abs(xy) > len(u) * EPS * np.sqrt(xx * yy)
            turned |= bool(skew.any())
            slope = np.where(skew, (yy - xx) / np.where(skew, 2 * xy, 1), np.inf)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cosine = 1 / np.hypot(1, tangent)
            u[:, a], u[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    norms = np.sqrt((u * u).sum(axis=0))
    largest = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    return norms[largest] ** 2, (u[:, largest] / norms[largest]).T


def _scatter(points: DataFrame, centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each size of vectors, the sum of the products of their centred parts, added up over all tasks."""
    schema = "size int, i int, products array<double>"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_size(batch, "x"):
                if x.shape[1]:
                    part = centred(x.shape[1], x)
                    sums[x.shape[1]] = sums.get(x.shape[1], 0) + part.T @ part
        yield record_batch([(size, i, row) for size, rows in sums.items() for i, row in enumerate(rows)], to)

    cells = points.select("x").mapInArrow(run, schema).select("size", "i", F.posexplode("products").alias("j", "part"))
    table = cells.groupBy("size", "i", "j").agg(F.sum("part").alias("part")).toArrow()
    size, i, j, part = (table[c].to_numpy() for c in ("size", "i", "j", "part"))
    out = {}
    for s in np.unique(size).tolist():
        own = size == s
        out[s] = np.zeros((i[own].max() + 1,) * 2)
        out[s][i[own], j[own]] = part[own]
    return out


def fit(rows: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening for each size of the vectors in ``x`` (``array<bigint>``), each distinct vector counted once.

    There are fewer than ``components`` where the vectors vary in fewer
    directions, and none where all are equal.  ``identity_error`` is measured: the
    largest difference between the covariance of the whitened vectors and the
    identity.  An empty table gives no whitening.
    """
    points = rows.select("x").where("x is not null").distinct().checkpoint()
    parts = points.select(F.size("x").alias("size"), F.posexplode("x").alias("i", "part"))
    totals: dict[int, list] = {}
    for size, _, n, total in parts.groupBy("size", "i").agg(F.count("*"), F.sum("part")).orderBy("size", "i").collect():
        totals.setdefault(size, []).append((n, total))
    means = {size: (sums[0][0], np.array([total for _, total in sums])) for size, sums in totals.items()}
    found = {}
    for size, scatter in _scatter(points, lambda size, x: (means[size][0] * x - means[size][1]) / means[size][0]).items():
        n, sums = means[size]
        eigenvalues, axes = principal_axes(triangular_factor(scatter / n))
        found[size] = Whitening(n, sums, axes[:components], eigenvalues[:components], float(np.trace(scatter)) / n)
    for size, scatter in _scatter(points, lambda size, x: found[size].apply(x)).items():
        error = np.abs(scatter / found[size].n - np.eye(len(scatter))).max()
        found[size] = replace(found[size], identity_error=float(error))
    return found


def whiten(rows: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """``vec_id`` with its ``whitened`` vector, the share of variance that each component explains, and figures of the fit.

    ``rows`` has ``vec_id`` and ``x``; further columns are left out.  ``deviation`` is the
    exact sum over dimensions of ``(n * x - sum)`` squared.  Rows whose vector is
    null or of a size without a whitening are left out; repeated rows stay.
    """
    schema = "vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in by_size(batch, "x"):
                if model := fitted.get(x.shape[1]):
                    off, explained = model.off_centre(x), (model.eigenvalues / model.variance if model.variance else model.eigenvalues).tolist()
                    if np.abs(off.astype(float)).max() ** 2 * x.shape[1] >= 2.0 ** 62:
                        off = off.astype(object)  # Python's whole numbers have no limit
                    yield record_batch([(i, model.n, d, w, explained, model.identity_error) for i, d, w in
                                        zip(part.column("vec_id").to_pylist(), (off * off).sum(axis=1).tolist(), model.apply(x))], to)

    return rows.select(F.col("vec_id").cast("bigint"), "x").where("x is not null").mapInArrow(run, schema)
