"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded to a grid, so that sums are exact whatever order tasks end
in. The statistics come from each distinct vector once. Tasks add up centred
products, and only that square matrix, whose size is that of one vector
squared, reaches the driver. There a pivoted Cholesky decomposition turns it
into a triangular factor, whose columns are rotated until all are at right
angles (one-sided Jacobi): their lengths give the eigenvalues, their directions
the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.session import scratch_dir

#: Steps of the grid to one unit, and where its zero lies.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Larger entries have no place on the grid.
LARGEST = 2.0**40
_SUM_TASKS = 8


def _grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` usable entries, and these on the grid."""
    fits = np.array(pc.fill_null(pc.equal(pc.list_value_length(column), size), False))
    entries = column.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = (np.abs(entries) < LARGEST).all(axis=1)  # NULL reads as NaN
    fits[fits] = usable
    return fits, np.floor(GRID * entries[usable]).astype(np.int64) + ORIGIN


def _packed(points: np.ndarray) -> pa.Array:
    """Each row as bytes, those of equal weight side by side, which compresses well."""
    rows, size = points.shape
    data = np.ascontiguousarray(points.view(np.uint8).reshape(rows, size, 8).transpose(0, 2, 1))
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(np.arange(0, (rows + 1) * size * 8, size * 8, np.int32)), pa.py_buffer(data)])


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 8, size).transpose(0, 2, 1)
    return np.ascontiguousarray(data).view(np.int64).reshape(-1, size)


def _added(points: DataFrame, size: int, kind: type, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the matrix that ``terms`` makes of each, added up row by row in several tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(_unpacked(batch.column(0), size)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["line", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines[line] = lines.get(line, 0) + np.frombuffer(sums, kind)
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int32()), pa.array([x.tobytes() for x in lines.values()], pa.binary())], ["line", "sums"])

    parts = points.mapInArrow(add, "line int, sums binary").repartition(_SUM_TASKS, "line").mapInArrow(merge, "line int, sums binary")
    return np.array([np.frombuffer(r.sums, kind) for r in sorted(parts.collect())])


def triangular_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pivoted Cholesky: ``factor`` and ``order`` with ``matrix[order][:, order] == factor @ factor.T``.

    The factor has one column for each independent direction of the matrix.
    """
    left, size = matrix.astype(np.float64), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    least = size * np.finfo(float).eps * max(np.diag(left).max(initial=0), 0)
    for k in range(size):
        pivot = k + int(np.argmax(np.diag(left)[k:]))
        if left[pivot, pivot] <= least:
            return factor[:, :k], order
        for rows in (left, left.T, factor, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k:, k] = left[k:, k] / np.sqrt(left[k, k])
        left[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return factor, order


def _rounds(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds of disjoint pairs in which each two of ``count`` columns meet once."""
    seats = np.arange(count + count % 2)
    half = len(seats) // 2
    for _ in range(len(seats) - 1):
        one, other = seats[:half], seats[half:][::-1]
        both = (one < count) & (other < count)
        yield one[both], other[both]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def right_angled(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: the columns rotated in pairs until all are at right angles."""
    columns = factor.T.copy()
    turned = len(columns) > 1
    while turned:
        turned = False
        for i, j in _rounds(len(columns)):
            one, other = columns[i], columns[j]
            a, b, c = (one * one).sum(axis=1), (other * other).sum(axis=1), (one * other).sum(axis=1)
            skew = np.abs(c) > 4 * len(columns) * np.finfo(float).eps * np.sqrt(a * b)
            if skew.any():
                turned = True
                i, j, one, other = i[skew], j[skew], one[skew], other[skew]
                ratio = (b[skew] - a[skew]) / (2 * c[skew])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[i], columns[j] = cosine * one - sine * other, sine * one + cosine * other
    return columns.T


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance-like matrix, largest first, and its unit eigenvectors as columns."""
    factor, order = triangular_factor(matrix)
    columns = np.empty_like(factor)
    columns[order] = right_angled(factor)
    lengths = np.linalg.norm(columns, axis=0)
    falling = np.argsort(-lengths, kind="stable")
    return lengths[falling] ** 2, columns[:, falling] / lengths[falling]


@dataclass(frozen=True)
class Whitening:
    """Statistics of the distinct vectors, and the axes that whiten them."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def size(self) -> int:
        return len(self.sums)

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """``count`` times each entry's distance from the mean, exact."""
        wide = self.count * int(np.abs(points).max(initial=1)) >= 1 << 62
        return self.count * points.astype(object if wide else np.int64) - self.sums

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return self.offsets(points).astype(np.float64) / self.count @ self.axes


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit at most ``components`` axes to the distinct usable vectors of ``embeddings``.

    There are fewer axes if the vectors vary in fewer directions, none if all
    are equal or the table is empty.
    """
    size = embeddings.where("size(embedding) > 0").agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    nothing = Whitening(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0)
    if not size:
        return nothing

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_packed(_grid(batch.column(0), size)[1])], ["points"])

    path = f"{scratch_dir(embeddings.sparkSession, 'whitening')}/distinct"
    embeddings.select("embedding").mapInArrow(points, "points binary").distinct().write.parquet(path)
    distinct = embeddings.sparkSession.read.schema("points binary").parquet(path)

    totals = _added(distinct, size, np.int64, lambda x: np.append(x.sum(axis=0), len(x))[None])
    if not len(totals):
        return nothing
    count, sums = int(totals[0, -1]), totals[0, :-1]
    plain = Whitening(count, sums, np.eye(size), np.zeros(0), 0.0)

    def products(of: Whitening) -> np.ndarray:
        def terms(x: np.ndarray) -> np.ndarray:
            centred = of.whiten(x)
            return centred.T @ centred

        return _added(distinct, size, np.float64, terms) / count

    covariance = products(plain)
    values, axes = principal_axes(covariance)
    values, axes = values[:components], axes[:, :components]
    fitted = Whitening(count, sums, axes / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    error = np.abs(products(fitted) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(count, sums, fitted.axes, fitted.explained, float(error))


def whiten_embeddings(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for every row with a usable vector.

    ``whitened`` has one number for each axis of the model. ``deviation`` is
    the exact sum of squared distances from the mean, times the squared count
    of distinct vectors. Rows are left out if the vector is NULL, has an entry
    that is NULL, not finite or beyond 2**40 in size, or has not the length
    that most vectors have. Repeated rows stay.
    """
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if not own.count:
                continue
            fits, points = _grid(batch.column(1), own.size)
            offsets = own.offsets(points)
            wide = own.size * int(np.abs(offsets).max(initial=0)) ** 2 >= 1 << 63
            squares = (offsets.astype(object if wide else np.int64) ** 2).sum(axis=1)
            whitened = own.whiten(points)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fits)), pa.array([str(x) for x in squares.tolist()], pa.string()), lists], ["vec_id", "deviation", "whitened"],
            )

    rows = embeddings.select("vec_id", "embedding").mapInArrow(whiten, "vec_id long, deviation string, whitened array<double>")
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
