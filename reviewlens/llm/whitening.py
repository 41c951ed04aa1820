"""Whiten embeddings: project them on their principal components and give each of these unit variance.

Two passes over the vectors sum them and their centred products; both sums are
added in a tree of tasks, so what reaches the driver depends on the width only.
The covariance is diagonalized by divide and conquer: the polar factor of the
covariance minus a shift is +1 on the invariant subspace of the larger
eigenvalues and -1 on that of the smaller ones, so it gives a projector on
either. Each subspace is split in turn until single components are left. The
components are broadcast, and every vector is whitened where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value
from reviewlens.operators.newton import tree_sum

ship_by_value(__name__)

EPSILON = np.finfo(float).eps
#: Rows that a task multiplies at once.
CHUNK = 4096


@dataclass
class Whitening:
    """``components`` has a column for each eigenvector, by falling eigenvalue; ``n`` vectors with the given ``sums`` were fitted."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley iteration.

    ``least`` bounds the singular values from below; six steps bring it from rounding to 1.
    """
    n = len(a)
    x, least = a / np.linalg.norm(a), EPSILON
    while least < 1 - 10 * EPSILON:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        least *= (weight + b * square) / (1 + c * square)
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what a projector keeps."""
    start = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        start, _ = np.linalg.qr(projector @ start)
    return start


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces, that of the larger eigenvalues first.

    A shift that meets an eigenvalue separates nothing cleanly, so several are
    tried; the best separation is taken.
    """
    n, diagonal = len(a), np.sort(np.diag(a))
    best = None
    for shift in (diagonal[n // 2 - 1 : n // 2 + 1].mean(), diagonal.mean(), *(diagonal[0] + (diagonal[-1] - diagonal[0]) * np.array([0.31, 0.62, 0.17]))):
        factor = polar_factor(a - shift * np.eye(n))
        rank = int(round((np.trace(factor) + n) / 2))
        if 0 < rank < n:
            upper, lower = _basis((np.eye(n) + factor) / 2, rank), _basis((np.eye(n) - factor) / 2, n - rank)
            lower, _ = np.linalg.qr(lower - upper @ (upper.T @ lower))
            mixed = np.linalg.norm(upper.T @ a @ lower)
            if best is None or mixed < best[0]:
                best = mixed, upper, lower
            if mixed <= 10 * n * EPSILON * np.linalg.norm(a):
                break
    if best is None:
        raise ArithmeticError("no shift separates the spectrum")
    return best[1], best[2]


def eigenvectors(a: np.ndarray, noise: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, by spectral divide and conquer.

    A block that is diagonal up to rounding has its axes as eigenvectors.
    """
    noise = EPSILON * np.linalg.norm(a) if noise is None else noise
    n = len(a)
    if n < 2 or np.linalg.norm(a - np.diag(np.diag(a))) <= noise:
        return np.eye(n)
    if n == 2:
        angle = np.arctan2(2 * a[0, 1], a[0, 0] - a[1, 1]) / 2
        return np.array([[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]])
    parts = []
    for basis in _halves(a):
        inner = basis.T @ a @ basis
        parts.append(basis @ eigenvectors((inner + inner.T) / 2, noise))
    return np.hstack(parts)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order with their eigenvectors, without those that are zero up to rounding."""
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(values) * EPSILON * max(values.max(initial=0.0), 0.0)]
    return values[order], vectors[:, order]


def _moments(vectors: DataFrame, column: str, centre: np.ndarray | None) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum; with a ``centre``, the sum of the outer products of what lies off it."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0.0
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                rows = np.stack(batch["v"].iloc[at : at + CHUNK])
                n += len(rows)
                total = total + (rows.sum(axis=0) if centre is None else ((rows - centre).T @ (rows - centre)).ravel())
        if n:
            yield pd.DataFrame({"terms": [np.concatenate([[float(n)], total]).tobytes()]})

    partials = vectors.select(F.col(column).cast("array<double>").alias("v")).mapInPandas(add, "terms binary")
    total = np.atleast_1d(tree_sum(partials, vectors.rdd.getNumPartitions()))
    return int(total[0]), total[1:]


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of vectors of one width, centred before they are multiplied."""
    n, sums = _moments(vectors, column, None)
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    _, products = _moments(vectors, column, sums / n)
    return n, sums, products.reshape(len(sums), len(sums)) / n


def usable(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(column) > 0), F.lit(False))


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows that can be whitened: with a finite vector as wide as most are (the wider ones if two widths tie)."""
    finite = vectors.where(usable(column))
    widths = finite.groupBy(F.size(column).alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return finite.where(F.size(column) == (most["width"] if most else 0))


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Fit the components of all usable vectors; ``vectors`` is read several times and should be a table."""
    n, sums, found = covariance(usable_vectors(vectors, column), column)
    values, components = principal_components(found)
    return Whitening(n, sums, values, components, float(np.trace(found)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", most: int | None = None) -> DataFrame:
    """Add ``whitened``: the coordinates on the first ``most`` components (all, if not given), each of unit variance.

    Other columns stay, and an earlier ``whitened`` is replaced. It is null where
    the vector is missing, holds a null or a value that isn't finite, or has
    another width than the fitted ones. Components without variance are left
    out, so repeated vectors give fewer coordinates than the width. With an
    empty table fitted, it is null everywhere.
    """
    scaled = model.components[:, :most] / np.sqrt(model.eigenvalues[:most])
    shared = vectors.sparkSession.sparkContext.broadcast((model.sums / max(model.n, 1), scaled))

    @pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        centre, axes = shared.value
        found = pd.Series([None] * len(rows), dtype=object)
        known = np.flatnonzero(rows.notna())
        for at in range(0, len(known), CHUNK):
            part = known[at : at + CHUNK]
            found.iloc[part] = list((np.stack(rows.iloc[part]) - centre) @ axes)
        return found

    fitting = usable(column) & (F.size(column) == len(model.sums))
    return vectors.withColumn("whitened", project(F.when(fitting, F.col(column).cast("array<double>"))))
