"""Principal components of vectors, scaled to unit variance.

Spark sums the vectors and their centred products; the covariance that results
has the size of one vector squared, whatever the number of rows. Its largest
eigenvalues are then located by counts of the signs of shifted pivots, and
their vectors extracted interval by interval: an integral of shifted solves
around an interval keeps the directions that belong to it, and a small
eigenproblem in their span separates them. The counts say how many there must
be, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points of the quadrature around half an interval, spare directions in the search, and the most rounds for one interval.
_POINTS, _SPARE, _ROUNDS = 8, 4, 40


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of entries, after subtracting ``centre``: one matrix a task, added up by Spark."""
    size = len(centre)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch[0]) - centre).astype(float)
                total += centred.T @ centred
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    parts = rows.select(column).mapInArrow(partial, "products array<double>").select(F.posexplode("products").alias("at", "product"))
    total = np.zeros(size * size)
    for at, product in parts.groupBy("at").agg(F.sum("product")).toLocalIterator():
        total[at] = product
    return total.reshape(size, size)


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a symmetric matrix after reflections that keep its eigenvalues."""
    a = matrix.copy()
    side = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        x = a[k + 1 :, k].copy()
        norm = np.linalg.norm(x)
        side[k] = norm**2
        x[0] += np.copysign(norm, x[0])
        if norm == 0:
            continue
        x /= np.linalg.norm(x)
        block = a[k + 1 :, k + 1 :]
        p = block @ x
        p -= (x @ p) * x
        block -= 2 * (np.outer(x, p) + np.outer(p, x))
    return np.diag(a).copy(), side


def _above(tridiagonal: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: by the law of inertia, as many as there are positive pivots."""
    found, pivot = 0, 1.0
    for entry, side in zip(tridiagonal[0].tolist(), [0.0, *tridiagonal[1].tolist()]):
        pivot = (entry - shift - side / pivot) or -1e-300
        found += pivot > 0
    return found


def _located(tridiagonal: tuple[np.ndarray, np.ndarray], wanted: int, top: float) -> float:
    """The ``wanted``-th largest eigenvalue, by halving an interval until doubles are exhausted."""
    low, high = -top, top
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if _above(tridiagonal, middle) >= wanted else (low, middle)
    return low


def _extracted(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, and their vectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(_POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 + points))
    solvers = [np.linalg.inv((centre + turn) * np.eye(size) - matrix) * turn * weight / 2 for turn, weight in zip(turns, weights)]
    projector = sum(s.real for s in solvers)
    basis = np.random.default_rng(0).standard_normal((size, min(size, inside + _SPARE)))
    best = None
    for _ in range(_ROUNDS):
        basis = np.linalg.qr(projector @ basis)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        here = np.flatnonzero((values > low) & (values < high))
        if len(here) != inside:
            continue
        error = np.abs(matrix @ basis[:, here] - basis[:, here] * values[here]).max()
        if best and error >= best[0] / 2:
            return best[1:]
        best = error, values[here], basis[:, here]
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not separated")


def principal_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    There are ``wanted`` of them, or fewer where the rest are zero within rounding.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    reduced = _tridiagonal(matrix)
    floor = top * size * np.finfo(float).eps
    wanted = min(wanted, _above(reduced, floor)) if top else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    # Neighbours closer than a millionth are separated together; a gap must follow the last one wanted.
    known, clusters = [], []
    while len(clusters) < 2 or clusters[-1][0] < wanted:
        value = _located(reduced, len(known) + 1, top) if len(known) < size else known[-1] - top
        if not known or known[-1] - value > max(top * 1e-10, known[-1] * 1e-6):
            clusters.append([len(known), value, value])
        known.append(value)
        clusters[-1][2] = value
    gaps = [upper[2] - lower[1] for upper, lower in zip(clusters, clusters[1:])]
    values, vectors = [], []
    for (_, first, last), above, below in zip(clusters, gaps[:1] + gaps, gaps):
        low, high = last - min(above, below) / 2, first + min(above, below) / 2
        found = _extracted(matrix, low, high, _above(reduced, low) - _above(reduced, high))
        values.append(found[0][::-1])
        vectors.append(found[1][:, ::-1])
    return np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]


def whitened(rows: DataFrame, key: str, vector: Column, components: int = 8) -> DataFrame:
    """Each row's place along the first principal components of all rows, one row for each component.

    ``vector`` is an array of whole numbers (embeddings in fixed point), so
    that sums are exact. Returned are ``key``, ``component`` (from 1),
    ``n`` (rows), ``deviation`` (the squared distance from the mean, times n
    squared; null where a long cannot hold it), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far
    the covariance of the whitened rows is from the identity).

    Rows whose vector is null or empty, holds nulls, or has not the commonest
    length (of equals, the longest) are left out. Directions in which the rows do not vary are no
    components, so equal rows, or no rows, give none.
    """
    rows = rows.select(F.col(key), vector.cast("array<long>").alias("x")).where("size(x) > 0 AND NOT exists(x, c -> c IS NULL)")
    empty = rows.select(
        key, F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
        F.lit(0.0).alias("whitened"), F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"),
    )
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return empty
    size, n = common
    rows = rows.where(F.size("x") == size)
    sums = np.zeros(size, dtype=np.int64)
    for at, total in rows.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c")).collect():
        sums[at] = total

    # Whole-number centres keep products exact; what they are off the mean by is taken out at the end.
    centre = np.rint(sums / n).astype(np.int64)
    off = (sums - n * centre) / n
    covariance = _products(rows, "x", centre) / n - np.outer(off, off)
    values, vectors = principal_components(covariance, components)
    if not len(values):
        return empty.limit(0)
    scaled = vectors / np.sqrt(values) / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch["x"]) * n - sums
            deviation = (apart * apart).sum(axis=1)
            held = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            places = pa.array(list(apart @ scaled), pa.list_(pa.float64()))
            yield pa.record_batch([batch[key], pa.array(deviation, mask=~held), places], [key, "deviation", "places"])

    kind = rows.schema[key].dataType.simpleString()
    found = rows.mapInArrow(project, f"`{key}` {kind}, deviation long, places array<double>")
    error = np.abs(_products(found, "places", np.zeros(len(values))) / n - np.eye(len(values))).max()
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return found.select(key, "deviation", F.posexplode("places").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
