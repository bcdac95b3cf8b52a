"""Whitens embedding vectors: projects them on their leading principal components and scales
each component to variance 1, so that no direction outweighs the others in later comparisons.

Vectors are whole numbers, as quantised embeddings are, so their sums are exact however Spark
deals the rows out. One pass adds up the vectors, a second one multiplies them around their
mean, and what remains is a matrix of the vectors' size. Its eigenvectors are found on the
Spark driver: Householder mirrors turn the matrix into a tridiagonal one, counting sign changes
brackets the largest eigenvalues, and inverse iteration gives their vectors. They go to all tasks for the
projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 8
#: Entries are smaller than this, so that they are exact as floating-point numbers too.
LIMIT = 1 << 53
#: Numbers of a batch that are worked on at once.
BLOCK_VALUES = 1 << 20
HALF_BITS = 26
EPSILON = np.finfo(float).eps


def quantised(vector: Column, scale: float = 1024.0) -> Column:
    """Each entry times ``scale``, rounded down to a whole number (long); null for entries that
    are null, not finite or too large."""
    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(F.abs(scaled) < LIMIT, F.floor(scaled))  # not so for NaN, which is above all numbers

    return F.transform(vector, whole)


# --- eigenvectors of a symmetric matrix ------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and subdiagonal of a similar tridiagonal matrix, and the mirrors that led there."""
    rest, mirrors = matrix.astype(float), []
    size = len(rest)
    below = np.zeros(max(size - 1, 0))
    for k in range(size - 1):
        column = rest[k + 1:, k]
        length = np.linalg.norm(column)
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        below[k] = -np.copysign(length, column[0])
        mirror /= np.linalg.norm(mirror) or 1.0
        inner = rest[k + 1:, k + 1:]
        image = inner @ mirror
        image = 2 * (image - (mirror @ image) * mirror)
        inner -= np.outer(mirror, image) + np.outer(image, mirror)
        mirrors.append(mirror)
    return np.diag(rest).copy(), below, mirrors


def count_below(diagonal: np.ndarray, below: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point (Sturm's count)."""
    squares = np.append(0.0, below ** 2)
    tiny = np.finfo(float).tiny / EPSILON
    pivot, count = np.ones(len(points)), np.zeros(len(points), np.int64)
    for entry, square in zip(diagonal, squares):
        pivot = entry - points - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, below: np.ndarray, wanted: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix in falling order, by bisection."""
    size = len(diagonal)
    reach = np.abs(np.append(below, 0)) + np.abs(np.append(0, below))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    margin = 4 * EPSILON * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    ranks = size - np.arange(1, wanted + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, below, middle) <= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, below: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solves (T - value) x = right by elimination with row exchanges; pivots are at least ``least``."""
    size = len(diagonal)
    rows, x = [], right.tolist()
    a = (diagonal - value).tolist()
    b = [*below.tolist(), 0.0]
    now = (a[0], b[0], 0.0)
    for i in range(size - 1):
        following = (b[i], a[i + 1], b[i + 1])
        if abs(following[0]) > abs(now[0]):
            now, following = following, now
            x[i], x[i + 1] = x[i + 1], x[i]
        pivot = now[0] if abs(now[0]) > least else least
        factor = following[0] / pivot
        rows.append((pivot, now[1], now[2]))
        now = (following[1] - factor * now[1], following[2] - factor * now[2], 0.0)
        x[i + 1] -= factor * x[i]
    rows.append((now[0] if abs(now[0]) > least else least, 0.0, 0.0))
    x += [0.0, 0.0]
    for i in reversed(range(size)):
        pivot, first, second = rows[i]
        x[i] = (x[i] - first * x[i + 1] - second * x[i + 2]) / pivot
    return np.array(x[:size])


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix in falling order, and their unit vectors as
    rows. Vectors of eigenvalues close together are kept at right angles to each other."""
    diagonal, below, mirrors = tridiagonal(matrix)
    wanted = min(wanted, len(diagonal))
    if not wanted:
        return np.zeros(0), np.zeros((0, len(diagonal)))
    values = largest_eigenvalues(diagonal, below, wanted)
    norm = max(np.abs(diagonal).max(), np.abs(below).max(initial=0.0)) or 1.0
    vectors = np.zeros((wanted, len(diagonal)))
    cluster, shifted = 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            cluster = i
        shifted = min(value, shifted - 10 * EPSILON * norm)  # equal values would give equal vectors
        vector = np.random.default_rng(i).standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal, below, shifted, vector, EPSILON * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= vectors[cluster:i].T @ (vectors[cluster:i] @ vector)
            vector /= np.linalg.norm(vector)
        vectors[i] = vector
    for k in reversed(range(len(mirrors))):
        part = vectors[:, k + 1:]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    return values, vectors


# --- whitening -------------------------------------------------------------------------------

@dataclass
class Whitening:
    """What is known of a table of vectors: their number, the sum of each dimension, the leading
    components as rows with their variances, and the variance of all dimensions together."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def _matrices(batch: pa.RecordBatch, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row positions and matrix of the vectors without nulls, by length and in blocks."""
    lists = batch["vector"]
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = lists.flatten()
    known = pc.is_valid(entries).to_numpy(zero_copy_only=False)
    values = pc.fill_null(entries, 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    whole = np.append(0, np.cumsum(known))
    usable = (lengths > 0) & (whole[starts + lengths] - whole[starts] == lengths)
    for length in [size] if size else np.unique(lengths[usable]).tolist():
        at = np.flatnonzero(usable & (lengths == length))
        step = max(1, BLOCK_VALUES // length)
        for i in range(0, len(at), step):
            some = at[i:i + step]
            yield some, values[starts[some, None] + np.arange(length)]


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact sums of the vectors of the commonest length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, rows in _matrices(batch):  # in two halves, whose sums fit
                part = np.stack([np.full(rows.shape[1], len(at)), (rows >> HALF_BITS).sum(0), (rows & (1 << HALF_BITS) - 1).sum(0)])
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + part
        for length, total in totals.items():
            yield pa.record_batch([pa.array(np.full(length, length)), pa.array(np.arange(length)), *map(pa.array, total)],
                                  ["length", "i", "n", "high", "low"])

    parts = vectors.mapInArrow(add, "length long, i long, n long, high long, low long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]
    every = parts.groupBy("length", "i").agg(*exact)
    commonest = every.where("i = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if commonest is None:
        return 0, []
    rows = every.where(F.col("length") == commonest["length"]).orderBy("i").collect()
    return int(commonest["n"]), [(int(r["high"]) << HALF_BITS) + int(r["low"]) for r in rows]


def _centred(rows: np.ndarray, count: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors less their mean, as floating-point numbers, and exactly: as whole numbers less
    a fraction, of which the numerator over ``count`` is given."""
    whole, left = (np.array(part, np.int64) for part in zip(*(divmod(s, count) for s in sums)))
    moved = rows - whole
    return moved - left / count, moved, left


def _covariance(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, rows in _matrices(batch, size):
                centred = _centred(rows, count, sums)[0]
                total += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(list(total))], ["i", "products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, products in zip(batch["i"].to_pylist(), batch["products"]):
                totals[i] = totals.get(i, 0.0) + products.values.to_numpy()
        yield pa.record_batch([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                              ["i", "products"])

    schema = "i long, products array<double>"
    rows = vectors.mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema).orderBy("i").collect()
    total = np.array([r["products"] for r in rows]) / count
    return (total + total.T) / 2


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits on all of ``vectors`` (``vector``, array<long>).

    Null vectors, vectors with a null entry, and those of another than the commonest length are
    passed over. Directions without variance are no components, so there may be fewer than asked
    for, and none for an empty table.
    """
    vectors = vectors.select("vector")
    count, sums = _sums(vectors)
    if not count:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, count, sums)
    total = float(np.trace(covariance))
    variances, axes = leading_components(covariance, components)
    kept = variances > len(sums) * EPSILON * total
    return Whitening(count, sums, axes[kept], variances[kept], total)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, vector): ``vec_id``, ``whitened`` (array<double>, one value per
    component), and ``deviation``, the squared distance from the mean times the squared number of fitted vectors,
    which is a whole number (decimal, null beyond 38 digits).
    """
    count, sums = fit.count, fit.sums
    scaled = (fit.components / np.sqrt(fit.variances)[:, None]).T if len(fit.variances) else np.zeros((len(sums), 0))

    def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sums of products, in Python's numbers if they might not fit."""
        top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
        kind = np.int64 if top < 1 << 62 else object
        return (a.astype(kind) * b.astype(kind)).sum(1).astype(object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _matrices(batch, len(sums)) if sums else ():
                centred, moved, left = _centred(rows, count, sums)
                rest = sum(int(x) ** 2 for x in left)
                deviation = count * count * exact(moved, moved) - 2 * count * exact(moved, left) + rest
                fitting = [d if d < 10**38 else None for d in deviation]
                offsets = pa.array(np.arange(len(at) + 1) * scaled.shape[1], pa.int32())
                yield pa.record_batch([batch["vec_id"].take(pa.array(at)), pa.array(fitting, pa.decimal128(38, 0)),
                                       pa.ListArray.from_arrays(offsets, pa.array((centred @ scaled).ravel()))],
                                      ["vec_id", "deviation", "whitened"])

    schema = T.StructType([vectors.schema["vec_id"], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.select("vec_id", "vector").mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity matrix; 0
    without components."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    value = lambda i: F.get("whitened", F.lit(i))
    found = whitened.agg(*(F.covar_pop(value(i), value(j)) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
