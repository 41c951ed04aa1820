"""L2-penalized logistic regression by a distributed quasi-Newton method.

Minimizes ``C * sum(log loss) + 1/2 * ||w||^2`` with unpenalized intercepts,
without feature scaling, for two classes and (with one weight vector per
class) for several. The objective is smooth and strictly convex. On this weakly
penalized, unscaled problem a first-order solver needs hundreds of passes over the
data, and Newton's method sums a new Hessian in each of its passes, which costs far
more than a gradient: it grows with the square of the words in a review.

So the Hessian ``X^T diag(p(1-p)) X`` of all rows is summed only every few steps, while the weights
still move, and L-BFGS corrects it in between. Those steps need only the loss and the gradient
of all rows, which a pass sums for several fits at once: the fits of a cross-validation
share every pass and the Hessian. Each ends at the optimum of its own rows.

Passes run as Arrow ``mapInArrow`` tasks over the persisted training rows, at most one task per
core. Their sums are bounded by the feature width, not by the data. The gradients come to the
driver as they are; Hessians (one ``(d+1)^2`` triangle per pair of classes) are first added in a tree of tasks,
so at most three reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens._pickling import ship_by_value
from reviewlens.operators.vectors import vector_struct

ship_by_value(__name__)

# Widest feature vector solved this way: the Hessian has (width + 1)^2 entries.
MAX_WIDTH = 4096
# Largest number of parameters, classes x (width + 1), for more than two classes.
MAX_MULTINOMIAL_PARAMETERS = 8192
# Entry pairs (outer-product terms) per block inside a task, bounding its memory.
PAIRS_PER_CHUNK = 2_000_000
# A dense matrix product takes about as long for this many entry pairs as one pair of stored entries does by itself.
DENSE_GAIN = 1000
# Training rows packed into one row of the table that the passes read.
ROWS_PER_BLOCK = 2000
# The Hessian is summed anew after this many steps while weights change by more than SETTLED (relatively).
STEPS_PER_HESSIAN = 5
SETTLED = 1e-4
# Earlier steps that correct the Hessian.
MEMORY = 30


@dataclass
class Rows:
    """Some training rows: class position and fold of each, and the entries of their sparse vectors.

    The intercept is the last entry (index ``width``, value 1) of every row.
    """

    target: np.ndarray
    fold: np.ndarray
    lengths: np.ndarray
    idx: np.ndarray
    val: np.ndarray

    @cached_property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def margins(self, w: np.ndarray) -> np.ndarray:
        """``w . x`` of every row for each row of ``w``."""
        return np.stack([np.bincount(self.row, weights=self.val * one[self.idx], minlength=len(self.lengths)) for one in w])


PACKED = "target binary, fold binary, lengths binary, idx binary, val binary"


def _entries(target: pa.Array, fold: pa.Array, kind: pa.Array, indices: pa.ListArray, values: pa.ListArray) -> tuple[np.ndarray, ...]:
    """The arrays of :class:`Rows`, without intercepts, from the storage of sparse (kind 0) and dense (kind 1) vectors."""
    target, fold, kind, lengths, val = (
        a.to_numpy(zero_copy_only=False) for a in (target, fold, kind, values.value_lengths(), values.flatten()))
    row = np.repeat(np.arange(len(lengths)), lengths)
    idx = np.arange(len(val)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    idx[kind[row] == 0] = indices.flatten().to_numpy(zero_copy_only=False)
    stored = val != 0
    return target, fold, np.bincount(row[stored], minlength=len(lengths)), idx[stored], val[stored]


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Up to ROWS_PER_BLOCK training rows per output row, as the bytes of the arrays of :class:`Rows`."""
    for batch in (part.slice(i, ROWS_PER_BLOCK) for part in batches for i in range(0, part.num_rows, ROWS_PER_BLOCK)):
        kind, _, indices, values = batch.column("f").flatten()
        target, fold, stored, idx, val = _entries(batch.column("target"), batch.column("fold"), kind, indices, values)
        # np.insert places each row's intercept behind its last entry.
        ends = np.cumsum(stored)
        arrays = (target, fold, stored + 1, np.insert(idx, ends, width), np.insert(val, ends, 1.0))
        types = (np.int32, np.int32, np.int32, np.int32, np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([a.astype(t).tobytes()]) for a, t in zip(arrays, types)], names=list(Rows.__annotations__))


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    for batch in batches:
        for target, fold, lengths, idx, val in zip(*batch.columns):
            numbers = (np.frombuffer(a.as_buffer(), np.int32).astype(np.int64) for a in (target, fold, lengths, idx))
            yield Rows(*numbers, np.frombuffer(val.as_buffer(), np.float64))


def _in_chunks(rows: Rows) -> Iterator[Rows]:
    """The rows in chunks of up to about PAIRS_PER_CHUNK entry pairs (at least one row)."""
    pairs = np.cumsum(rows.lengths * (rows.lengths + 1) // 2)
    ends = np.cumsum(rows.lengths)
    start = 0
    while start < len(pairs):
        done = pairs[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_PER_CHUNK, side="right")))
        entries = slice(ends[start - 1] if start else 0, ends[stop - 1])
        own = slice(start, stop)
        yield Rows(rows.target[own], rows.fold[own], rows.lengths[own], rows.idx[entries], rows.val[entries])
        start = stop


def _probabilities(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities (one row per weight vector) and the logarithm of their divisor.

    A single weight vector is that of the second of two classes.
    """
    if len(margins) == 1:
        return 0.5 * (1.0 + np.tanh(0.5 * margins)), np.logaddexp(0.0, margins[0])
    top = margins.max(axis=0)
    exps = np.exp(margins - top)
    total = exps.sum(axis=0)
    return exps / total, np.log(total) + top


def _gradients(batches: Iterator[pa.RecordBatch], weights: np.ndarray, left_out: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per fit over one partition: its rows, all rows, and the log loss and gradient of its rows (all folds but one)."""
    fits, vectors, dim = weights.shape
    sums = np.zeros((fits, 3 + vectors * dim))
    for rows in _read_rows(batches):
        row = rows.row
        own = rows.target == (np.arange(vectors)[:, None] if vectors > 1 else 1)
        for total, w, fold in zip(sums, weights, left_out):
            counts = rows.fold != fold
            margins = rows.margins(w)
            p, log_total = _probabilities(margins)
            total[0] += np.count_nonzero(counts)
            total[1] += len(counts)
            total[2] += np.sum((log_total - np.sum(margins * own, axis=0))[counts])
            slopes = (p - own) * counts
            total[3:] += np.concatenate([np.bincount(rows.idx, weights=rows.val * s[row], minlength=dim) for s in slopes])
    yield pa.RecordBatch.from_pydict({"terms": [sums.tobytes()]})


def _class_pairs(vectors: int) -> list[tuple[int, int]]:
    """Pairs of classes whose Hessian blocks are summed; the blocks of a class sum to zero, which gives its own one."""
    return [(k, m) for k in range(vectors) for m in range(k + 1, vectors)] or [(0, 0)]


def _hessians(batches: Iterator[pa.RecordBatch], w: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Upper triangles of ``X^T diag(p_k p_m) X`` over one partition for each pair of classes.

    Rows with many entries for their width are multiplied as a dense matrix. Of others only
    the stored entries are multiplied, and added in place.
    """
    vectors, dim = w.shape
    blocks = np.zeros((len(_class_pairs(vectors)), dim * dim))
    for rows in (chunk for read in _read_rows(batches) for chunk in _in_chunks(read)):
        p, _ = _probabilities(rows.margins(w))
        if DENSE_GAIN * np.sum(rows.lengths * (rows.lengths + 1) // 2) > len(rows.lengths) * dim * dim:
            x = np.zeros((len(rows.lengths), dim))
            for block, (k, m) in zip(blocks, _class_pairs(vectors)):
                root = np.sqrt(p[k] * (p[m] if k != m else 1.0 - p[k]))
                x[rows.row, rows.idx] = rows.val * root[rows.row]
                block += (x.T @ x).ravel()
            continue
        # Pairs (e, f) with f at or after e in its row: a row's indices ascend, so they are the
        # upper triangle of each row's outer product.
        total = len(rows.idx)
        following = np.repeat(np.cumsum(rows.lengths), rows.lengths) - np.arange(total)
        left = np.repeat(np.arange(total), following)
        right = left + np.arange(left.size) - np.repeat(np.cumsum(following) - following, following)
        key = rows.idx[left] * dim + rows.idx[right]
        product = rows.val[left] * rows.val[right]
        pairs_of_row = np.bincount(rows.row, weights=following, minlength=len(rows.lengths)).astype(np.int64)
        for block, (k, m) in zip(blocks, _class_pairs(vectors)):
            s = p[k] * (p[m] if k != m else 1.0 - p[k])
            np.add.at(block, key, product * np.repeat(s, pairs_of_row))
    upper = np.triu_indices(dim)
    yield pa.RecordBatch.from_pydict({"terms": [np.concatenate([b.reshape(dim, dim)[upper] for b in blocks]).tobytes()]})


def _whole_hessian(packed: np.ndarray, vectors: int, dim: int) -> np.ndarray:
    """The Hessian over all classes' weights from the triangles of :func:`_hessians`."""
    hessian = np.zeros((vectors, dim, vectors, dim))
    upper = np.triu_indices(dim)
    for (k, m), triangle in zip(_class_pairs(vectors), packed.reshape(-1, len(upper[0]))):
        block = np.zeros((dim, dim))
        block[upper] = triangle
        block += np.triu(block, 1).T
        hessian[k, :, k] += block
        if k != m:
            hessian[m, :, m] += block
            hessian[k, :, m] = hessian[m, :, k] = -block
    return hessian.reshape(vectors * dim, vectors * dim)


def _sum_payloads(batches):
    """Sum the float64 arrays carried as bytes in the rows of one partition."""
    total = None
    for pdf in batches:
        for payload in pdf["terms"]:
            part = np.frombuffer(payload, dtype=np.float64)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"terms": [total.tobytes()]})


def tree_sum(partials: DataFrame, partitions: int) -> np.ndarray:
    """Add the per-partition arrays in a tree of Arrow tasks; at most three reach the driver."""
    groups = partitions
    while groups > 3:
        groups = max(2, math.ceil(math.sqrt(groups)))
        partials = partials.repartition(groups).mapInPandas(_sum_payloads, "terms binary")
    return sum(np.frombuffer(payload.as_buffer(), dtype=np.float64) for payload in partials.toArrow()["terms"])


def solver_tasks(spark: SparkSession) -> int:
    """Most tasks that hold the training rows while a solver goes over them again and again.

    Set by ``spark.reviewlens.solverTasks``; by default as many as a shuffle has partitions.
    """
    return int(spark.conf.get("spark.reviewlens.solverTasks", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def cached_for_passes(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute and cache ``data`` in all its tasks, then merge the cached rows; returns both tables.

    The text features behind ``data`` are so computed once and in parallel,
    however few tasks the passes use.
    """
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    cached.write.format("noop").mode("overwrite").save()
    return cached, cached.coalesce(solver_tasks(data.sparkSession))


@dataclass
class Fit:
    """One penalized fit on its way to the optimum: its rows are those of all folds but ``left_out``."""

    C: float
    left_out: int | None = None
    weights: np.ndarray | None = None
    loss: float = math.inf
    gradient: np.ndarray | None = None
    direction: np.ndarray | None = None
    length: float = 1.0
    #: Changes of the weights and of the gradient in the latest steps.
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    #: Largest change of a weight in the latest step, relative to the weights.
    change: float = math.inf

    def trial(self) -> np.ndarray:
        return self.weights if self.direction is None else self.weights - self.length * self.direction

    def move(self, loss: float, gradient: np.ndarray) -> None:
        """Step to the trial point if it lowers the loss (within rounding), else try half the way."""
        if self.direction is not None:
            expected = 1e-4 * self.length * float(self.gradient @ self.direction)
            if not loss <= self.loss - expected + 1e-11 * abs(self.loss):
                self.length /= 2
                return
            step = -self.length * self.direction
            if step @ (gradient - self.gradient) > 0:
                self.steps = [*self.steps, (step, gradient - self.gradient)][-MEMORY:]
            self.weights = self.weights + step
            self.change = float(np.max(np.abs(step))) / max(1.0, float(np.max(np.abs(self.weights))))
        self.loss, self.gradient, self.direction, self.length = loss, gradient, None, 1.0

    def aim(self, inverse: np.ndarray) -> None:
        """The next direction: the gradient through the inverse Hessian, corrected by the latest steps (L-BFGS)."""
        q = self.gradient.copy()
        shares = []
        for step, bend in reversed(self.steps):
            shares.append(float(step @ q) / float(step @ bend))
            q -= shares[-1] * bend
        q = inverse @ q
        if self.steps:
            step, bend = self.steps[-1]
            q *= float(step @ bend) / float(bend @ (inverse @ bend))
        for (step, bend), share in zip(self.steps, reversed(shares)):
            q += step * (share - float(bend @ q) / float(step @ bend))
        self.direction = q


def fit_logistic(features: DataFrame, features_col: str, target_col: str, classes: int, width: int, fits: Sequence[Fit],
                 fold_col: str | None = None, max_iter: int = 10000, tol: float = 1e-6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (one row per class) and intercepts of each fit for targets ``0..classes-1``; one row, of the second, for two classes.

    With several classes the loss does not change when every intercept moves by the same amount, so the
    last one is held at 0. A fit ends after a step whose largest change is below a thousandth of ``tol``
    (relative to the weights), which leaves an error of that order. Raises an error if ``max_iter`` passes don't
    get there.
    """
    vectors, dim = (1 if classes == 2 else classes), width + 1
    if width > MAX_WIDTH or (vectors > 1 and classes * dim > MAX_MULTINOMIAL_PARAMETERS):
        raise ValueError(f"{classes} classes of width {width} are too many parameters for this solver")
    fold = F.lit(-1) if fold_col is None else F.col(fold_col)
    data = features.select(F.col(target_col).cast("int").alias("target"), fold.cast("int").alias("fold"), vector_struct(features_col).alias("f"))
    penalty = np.tile(np.append(np.ones(width), 0.0), vectors)
    held = [] if vectors == 1 else [vectors * dim - 1]
    ridge = penalty.copy()
    ridge[held] = 1.0
    for fit in fits:
        fit.weights = np.zeros(vectors * dim)
    data, passes = cached_for_passes(data.mapInArrow(lambda it: _pack(it, width), PACKED))
    try:
        tasks = passes.rdd.getNumPartitions()
        moving = list(fits)
        inverses: dict[float, np.ndarray] = {}
        age = STEPS_PER_HESSIAN
        for _ in range(max_iter):
            points = np.stack([fit.trial() for fit in moving])
            folds = np.array([-2 if fit.left_out is None else fit.left_out for fit in moving])
            shaped = points.reshape(len(moving), vectors, dim)
            parts = passes.mapInArrow(lambda it: _gradients(it, shaped, folds), "terms binary").toArrow()["terms"]
            sums = sum(np.frombuffer(part.as_buffer()) for part in parts).reshape(len(moving), -1)
            for fit, w, total in zip(moving, points, sums):
                gradient = fit.C * total[3:] + penalty * w
                gradient[held] = 0.0
                fit.move(fit.C * total[2] + 0.5 * float(penalty @ (w * w)), gradient)
            share = float(np.mean(sums[:, 0] / sums[:, 1]))
            moving = [fit for fit in moving if fit.change > 1e-3 * tol]
            if not moving:
                return [(w[:, :width], w[:, width]) for w in (fit.weights.reshape(vectors, dim) for fit in fits)]
            if age >= STEPS_PER_HESSIAN and max(fit.change for fit in moving) > SETTLED:
                # One Hessian, at the mean of the weights, serves all fits in proportion to their rows.
                center = np.mean([fit.weights for fit in moving], axis=0).reshape(vectors, dim)
                triangles = tree_sum(passes.mapInArrow(lambda it: _hessians(it, center), "terms binary"), tasks)
                hessian = _whole_hessian(triangles, vectors, dim)
                hessian[held, :] = hessian[:, held] = 0.0
                inverses.clear()
                for C in {fit.C for fit in moving}:
                    inverses[C] = np.linalg.inv(C * share * hessian + np.diag(ridge))
                age = 0
            age += 1
            for fit in moving:
                if fit.direction is None:
                    fit.aim(inverses[fit.C])
        raise RuntimeError(f"the fit did not converge in {max_iter} passes")
    finally:
        data.unpersist()
