"""Whiten vectors with an eigendecomposition that is updated row by row.

Each partition keeps the count, mean and spectrum of the rows it has seen. A new row changes the
scatter around the mean by one rank, and so does each part of another partition's spectrum: the
new eigenvalues are the roots of a secular equation. Spectra are merged in small groups until one is
left. A last pass over all rows measures the covariance in the axes found, which takes out what
rounding has left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.storage import stored

#: Parts of an update, relative to the scatter, that change no eigenvalue.
NEGLIGIBLE = 4 * np.finfo(float).eps
#: An axis whose share of the largest variance is below this has no variance to scale by.
NO_VARIANCE = 1e-12
#: So many spectra are merged in one task.
MERGED = 8
_ROWS = 4096
_SPECTRUM = "part long, n long, mean array<double>, values array<double>, axes array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(weights / (poles - x)) = 0, where ``poles`` rise and ``weights`` are positive.

    There is one root above each pole. Row i of the result holds root i minus every pole, which keeps
    the digits of roots close to a pole. On either side of a root, the sum is replaced by a simple fraction of equal value
    and slope at the nearest pole; bisection takes over where such a step would leave the bracket.
    """
    size = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    upper = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    upper[-1] = False
    origin = np.arange(size) + upper
    shifted = poles - poles[origin][:, None]
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, np.where(np.arange(size) == size - 1, gaps, gaps / 2))
    root = (low + high) / 2
    left_pole = np.where(upper, -gaps, 0.0)
    right_pole = np.where(upper, 0.0, gaps)
    below = np.tri(size)
    for _ in range(80):
        inverse = 1 / (shifted - root[:, None])
        under = inverse * below
        left, left_slope = under @ weights, (under * inverse) @ weights
        right, right_slope = inverse @ weights - left, (inverse * inverse) @ weights - left_slope
        value = 1 + left + right
        done = np.abs(value) <= size * np.finfo(float).eps * (1 + right - left)
        low, high = np.where(value < 0, root, low), np.where(value > 0, root, high)
        if done.all():
            break
        # value = c + a / (left_pole - x) + b / (right_pole - x), with a, b and c from both sides' slopes
        to_left, to_right = left_pole - root, right_pole - root
        a, b = left_slope * to_left**2, right_slope * to_right**2
        c = value - left_slope * to_left - right_slope * to_right
        linear = c * (to_left + to_right) + a + b
        constant = value * to_left * to_right
        spread = np.sqrt(np.maximum(linear**2 - 4 * c * constant, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear > 0, 2 * constant / (linear + spread), (linear - spread) / (2 * c))
        moved = root + step
        inside = (moved > low) & (moved < high)
        new = np.where(inside, moved, (low + high) / 2)
        if (done | (new == root)).all():
            break
        root = np.where(done, root, new)
    return root[:, None] - shifted


def _turned_together(values: np.ndarray, axes: np.ndarray, parts: np.ndarray, least: float) -> None:
    """Turn axes of equal eigenvalues until only the last of them has a part in the update."""
    for i in np.flatnonzero(np.diff(values) <= least):
        length = np.hypot(parts[i], parts[i + 1])
        if length > 0:
            cosine, sine = parts[i + 1] / length, parts[i] / length
            first, second = axes[:, i].copy(), axes[:, i + 1].copy()
            axes[:, i], axes[:, i + 1] = cosine * first - sine * second, sine * first + cosine * second
            parts[i], parts[i + 1] = 0.0, length


@dataclass
class Spectrum:
    """Count, mean, and eigenvalues (rising) and eigenvectors of the scatter of some rows."""

    size: int
    n: int = 0
    mean: np.ndarray = None
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    axes: np.ndarray = None

    def __post_init__(self):
        if self.mean is None:
            self.mean, self.axes = np.zeros(self.size), np.zeros((self.size, 0))

    def update(self, change: np.ndarray) -> None:
        """Add the product of ``change`` with itself to the scatter."""
        length = float(change @ change)
        if length == 0 or not np.isfinite(length):
            return
        parts = self.axes.T @ change
        if len(self.values) < self.size:
            rest = change - self.axes @ parts
            rest -= self.axes @ (self.axes.T @ rest)
            outside = np.sqrt(rest @ rest)
            if outside > 1e-10 * np.sqrt(length):  # a direction that no row had yet
                self.axes = np.column_stack([rest / outside, self.axes])
                self.values, parts = np.concatenate([[0.0], self.values]), np.concatenate([[outside], parts])
        least = NEGLIGIBLE * (self.values[-1] + length)
        _turned_together(self.values, self.axes, parts, least)
        active = np.flatnonzero(np.abs(parts) * np.sqrt(length) > least)
        if not len(active):
            return
        poles = self.values[active]
        away = secular_roots(poles, parts[active] ** 2)
        # Parts for which the roots found are exact; the eigenvectors from them are orthogonal.
        count = len(active)
        between = poles[:, None] - poles
        ratios = away / np.where(np.tri(count, k=-1, dtype=bool).T, between, np.vstack([between[1:], np.ones((1, count))]))
        exact = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.sign(parts[active])
        turned = exact / away
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        self.values[active] = poles + away[np.arange(count), np.arange(count)]
        self.axes[:, active] = self.axes[:, active] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def add_row(self, row: np.ndarray) -> None:
        """Take in a row: the scatter grows by its distance from the old mean."""
        apart = row - self.mean
        self.update(apart * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + apart / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the rows that another spectrum stands for."""
        if not other.n:
            return
        apart, both = other.mean - self.mean, self.n + other.n
        self.update(apart * np.sqrt(self.n * other.n / both))
        for value, axis in zip(other.values, other.axes.T):
            self.update(axis * np.sqrt(max(value, 0.0)))
        self.mean = self.mean + apart * (other.n / both)
        self.n = both

    def batch(self, part: int) -> pa.RecordBatch:
        columns = [pa.array([[*map(float, x)]], pa.list_(pa.float64())) for x in (self.mean, self.values, self.axes.ravel())]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([self.n], pa.int64()), *columns], ["part", "n", "mean", "values", "axes"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _partition_spectra(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give the spectrum of each partition's rows."""

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = Spectrum(size), None
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py() if part is None else part
                for row in _matrix(batch.column("vector"), size):
                    seen.add_row(row)
        if seen.n:
            yield seen.batch(part)

    return spectra


def _merged(size: int) -> Callable[[pa.Table], pa.Table]:
    """Merge the spectra of a group, in the order of their parts."""

    def merge(table: pa.Table) -> pa.Table:
        both, rows = Spectrum(size), table.sort_by("part").to_pylist()
        for row in rows:
            both.merge(Spectrum(size, row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["axes"]).reshape(size, -1)))
        return pa.Table.from_batches([both.batch(rows[0]["part"] // MERGED)])

    return merge


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up over all rows an array that ``products`` makes from each block of rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                total = total + products(_matrix(batch.column("vector").slice(first, _ROWS), size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int64)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.select("vector").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(len(rows))
    for row in rows:
        found[row.place] = row.value
    return found


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: ``mean``, and a column of ``scale`` for each component.

    ``n`` vectors were fitted. ``explained`` is each component's share of all variance, and
    ``identity_error`` the largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    mean: np.ndarray
    scale: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null, has the commonest length (the longest of equally common ones) and only finite entries."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size(value) > 0)
    good = vectors.where(F.coalesce(finite, F.lit(False)))
    commonest = good.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(column) == (commonest.size if commonest else 0))


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Find the axes of most variance of ``column`` over all rows, which must be usable; None without rows.

    Components are unit eigenvectors of the covariance (divisor n) by falling eigenvalue, up to
    ``components`` and the length of the vectors. The sum over all rows and the covariance in the axes
    found pass through Spark's driver: the square of a vector's length in numbers, however many rows there are.
    """
    vectors = vectors.select(F.col(column).cast("array<double>").alias("vector"))
    first = vectors.first()
    if first is None:
        return None
    size = len(first.vector)
    numbered = vectors.select(F.spark_partition_id().cast("long").alias("part"), "vector")
    spectra = stored(numbered.mapInArrow(_partition_spectra(size), _SPECTRUM), "spectra")
    while spectra.count() > 1:
        groups = spectra.groupBy(F.expr(f"part div {MERGED}"))
        spectra = stored(groups.applyInArrow(_merged(size), _SPECTRUM), "spectra")
    found = spectra.first()
    # The axes span all dimensions, also those in which no row differs from the others.
    axes = np.array(found.axes).reshape(size, -1)[:, ::-1]
    axes = np.linalg.qr(np.hstack([axes, np.eye(size)]))[0][:, :size]
    rough = np.array(found.mean)
    mean = rough + _summed(vectors, lambda rows: (rows - rough).sum(axis=0), size) / found.n

    def scatter(scale: np.ndarray) -> np.ndarray:
        def products(rows: np.ndarray) -> np.ndarray:
            turned = (rows - mean) @ scale
            return turned.T @ turned

        return _summed(vectors, products, size).reshape(scale.shape[1], -1) / found.n

    values, turn = np.linalg.eigh(scatter(axes))
    values, turn = values[::-1], turn[:, ::-1]
    total = values.sum()
    kept = min(components, size)
    some = values[:kept] > NO_VARIANCE * max(values[0], 0.0)
    scale = (axes @ turn)[:, :kept] / np.where(some, np.sqrt(np.where(some, values[:kept], 1.0)), np.nan)
    error = np.abs(scatter(scale[:, some]) - np.eye(some.sum())).max() if some.any() else np.nan
    return Whitening(found.n, mean, scale, np.where(some, values[:kept] / (total or 1.0), 0.0), float(error))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add column ``whitened``: the vector's place on each component, in standard deviations.

    ``vectors`` must be usable and may have any other columns; one named ``whitened`` is replaced. A component
    without variance gives NaN.
    """
    size, kept = fitted.scale.shape
    others = [c for c in vectors.columns if c != "whitened"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(column).cast(pa.list_(pa.float64())), size)
            flat = ((rows - fitted.mean) @ fitted.scale).ravel()
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * kept)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.ListArray.from_arrays(offsets, pa.array(flat))], [*others, "whitened"])

    schema = vectors.select(*others).withColumn("whitened", F.array(F.lit(0.0))).schema
    return vectors.select(*others).mapInArrow(project, schema)
