"""Whiten embeddings: uncorrelated components of variance one, by falling variance.

Spark sums up the covariance. Its leading eigenvectors come from contour
integration (FEAST): solving shifted systems at points of a circle in the complex
plane projects random vectors onto the eigenvectors whose eigenvalues the circle
encloses, and a small dense problem (Rayleigh-Ritz) tells them apart. How many
there are is known from the signs of the pivots of the shifted matrix, so none is
missed. Only the covariance, whose size is that of one vector squared, reaches
the driver.

Entries count in whole steps of 1/64, with 1,000,000 added, which keeps sums exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
LARGEST = 1 << 40  # steps; larger entries count as this
POINTS = 8  # of a contour, in its upper half
TOGETHER = 16  # eigenvalues in a contour, unless more are equal
ROUNDS = 20
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and its neighbours of a tridiagonal matrix with the eigenvalues of
    the symmetric ``matrix`` (Householder reflections)."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``shift``: as many as the
    shifted matrix has positive pivots (Sylvester's law of inertia)."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.finfo(float).tiny)
    above, pivot = 0, 1.0
    for a, b in zip(diagonal, np.append(0.0, beside)):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < tiny * _EPS:
            pivot = -tiny * _EPS
        above += pivot > 0
    return int(above)


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues from ``low`` to ``high``, as columns."""
    d = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    at, weight = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 + at))
    project = np.zeros((d, d))
    for w, t in zip(weight, turn):  # the lower half of the circle is the complex conjugate
        project += w / 2 * (radius * t * np.linalg.inv((centre + radius * t) * np.eye(d) - matrix)).real
    scale = np.abs(matrix).sum(axis=1).max()
    width = min(d, 2 * count + 8)
    while True:
        vectors = np.random.default_rng(1).standard_normal((d, width))
        for _ in range(ROUNDS):
            basis, _ = np.linalg.qr(project @ vectors)
            value, small = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ small
            best = np.argsort(np.maximum(low - value, value - high))[:count]  # values at the ends may be off by a rounding error
            error = np.linalg.norm(matrix @ vectors[:, best] - vectors[:, best] * value[best], axis=0).max()
            if error <= 4 * d * _EPS * scale:
                return vectors[:, best]
        if width == d:
            raise ArithmeticError(f"eigenvectors between {low} and {high} did not converge: {error}")
        width = min(d, 2 * width)  # many eigenvalues lie just outside


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric matrix without negative
    eigenvalues: the ``count`` largest, by falling value, without those that are zero."""
    matrix = np.array(matrix, float)
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    band = tridiagonal(matrix)
    zero = len(matrix) * _EPS * scale
    count = min(count, count_above(*band, zero))
    found, have, high = [], 0, scale * (1 + 1e-6)
    while have < count:
        low, above = zero, high
        while (more := count_above(*band, low) - have) > TOGETHER and above - low > 64 * _EPS * scale:
            middle = (low + above) / 2
            while count_above(*band, middle) == have and middle > low:  # nothing above it
                above, middle = middle, (low + middle) / 2
            low = middle
        found.append(_inside(matrix, low, high, more))
        have, high = have + more, low
    basis, _ = np.linalg.qr(np.hstack(found) if found else np.zeros((len(matrix), 0)))
    value, small = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-value)[:count]
    return value[order], (basis @ small)[:, order]


class Whitening(NamedTuple):
    """What turns vectors into components; see ``fit_whitening``."""

    n: int  # vectors that it was fitted on
    total: tuple[int, ...]  # of their steps, by entry
    variance: np.ndarray  # of each component, falling
    explained: np.ndarray  # shares of the whole variance
    axes: np.ndarray  # unit eigenvectors, as columns


def _steps(column: pa.Array, size: int) -> np.ndarray:
    x = np.array(column.flatten(), np.float64).reshape(-1, size)
    return np.clip(np.floor(STEPS * x), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    return rows if size is None else rows.where(F.size("embedding") == size)


def _products(rows: DataFrame, column: str, size: int, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of the products of each two entries, over all ``rows``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = values(batch.column(column))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    parts = rows.select(column).mapInArrow(add, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    out = np.zeros((size, size))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():  # size squared numbers
        out[i, j] = value
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable rows of ``vectors`` (vec_id, embedding); None if there are none.

    Vectors that are null or empty or hold null or non-finite entries are left out.
    If lengths differ, the most frequent length counts, the longer of two equally
    frequent ones. Components without variance don't exist, so there may be fewer
    than ``components``.
    """
    sums = _usable(vectors).groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sums is None:
        return None
    size, n = sums
    rows = _usable(vectors, size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _steps(batch.column("embedding"), size).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["i", "total"])

    parts = rows.select("embedding").mapInArrow(add, "i int, total bigint")
    total = dict(parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    total = tuple(int(total[i]) for i in range(size))
    mean = np.array([t / n for t in total])
    covariance = _products(rows, "embedding", size, lambda column: _steps(column, size) - mean) / n
    variance, axes = leading_eigenvectors(covariance, components)
    return Whitening(n, total, variance, variance / (np.trace(covariance) or 1.0), axes)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for each usable row of ``vectors`` of the model's length.

    ``whitened`` holds the components, ``deviation`` the exact sum of (n * steps - total)^2
    over all entries as a decimal, null if it has more than 38 digits.
    """
    n, total, size = model.n, model.total, len(model.total)
    mean = np.array([t / n for t in total])
    axes = model.axes / np.sqrt(model.variance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column("embedding"), size)
            largest = n * max(int(np.abs(steps).max(initial=0)), OFFSET)
            exact = np.int64 if 2 * largest < 1 << 62 else object
            away = steps.astype(exact) * n - np.array(total, exact)
            if exact is np.int64 and int(np.abs(away).max(initial=0)) ** 2 * size >= 1 << 63:
                away = away.astype(object)
            deviation = [Decimal(int(d)) if d < 10 ** 38 else None for d in (away * away).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)),
                pa.array(((steps - mean) @ axes).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return _usable(vectors, size).mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of ``whitened`` (see ``whiten``) is from that of independent
    components of variance one: the largest difference of an entry."""
    size = len(model.variance)
    if not size:
        return 0.0
    products = _products(whitened, "whitened", size, lambda column: np.array(column.flatten()).reshape(-1, size))
    return float(np.abs(products / model.n - np.eye(size)).max())


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1), n, deviation,
    whitened, explained (the component's share of the variance), identity_error.

    ``deviation`` is null where it doesn't fit a long. Repeated rows count as often as
    they occur; a null vec_id stays null; other columns are ignored.
    """
    model = fit_whitening(vectors, components)
    if model is None:
        model = Whitening(0, (0,), np.zeros(0), np.zeros(0), np.zeros((1, 0)))
        rows = vectors.sparkSession.createDataFrame([], "vec_id bigint, deviation decimal(38,0), whitened array<double>")
    else:
        rows = whiten(vectors, model)
    error = identity_error(rows, model)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)) if len(model.explained) else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
