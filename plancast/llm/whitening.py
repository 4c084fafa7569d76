"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

The vectors are rounded to whole numbers, so sums and products over all rows
are exact and do not depend on how the rows are partitioned. The scatter matrix
has the size of one vector squared; only it reaches the driver, where a pivoted
Cholesky factorisation gives a triangular factor and one-sided Jacobi rotations
make the columns of that factor orthogonal. Their squared norms are the
eigenvalues and the normalised columns the components, found without
the loss of accuracy that comes with multiplying the factor out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps of one whole number in a unit, and what is added to them.
SCALE, SHIFT = 64, 1_000_000
# Beyond this a component has no exact whole number of such steps.
LARGEST = 2.0**46
# Vectors multiplied at once.
BLOCK = 4096


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns from ``n`` vectors of whole numbers.

    ``sums`` adds them up; ``components`` has a unit column for each of the
    ``variances``, which fall; ``total`` is the variance of all dimensions.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor L with L @ L.T = scatter, taking the largest remaining diagonal entry first.

    The rows of L keep the order of ``scatter``. It has one column for each
    independent dimension, so a singular matrix gives a narrow factor.
    """
    rest = np.array(scatter, dtype=float)
    n = len(rest)
    columns, least = [], n * np.finfo(float).eps * max(rest.diagonal(), default=0.0)
    for _ in range(n):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        # Exactly nothing is left of a dimension that has been a pivot.
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, n).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision; longest first.

    As in a tournament every column meets every other once in a sweep, and
    pairs without a common column are rotated together.
    """
    n = factor.shape[1]
    # A column of zeros sits out with whoever meets it.
    out = np.pad(np.array(factor, dtype=float), ((0, 0), (0, n % 2)))
    places, half = np.arange(out.shape[1]), out.shape[1] // 2
    for _ in range(sweeps if n > 1 else 0):
        largest = 0.0
        for _ in range(len(places) - 1):
            p, q = places[:half], places[: half - 1 : -1]
            x, y = out[:, p], out[:, q]
            a, b, c = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(a * b)
            askew = np.abs(c) > np.finfo(float).eps * size
            largest = max(largest, (np.abs(c[askew]) / size[askew]).max(initial=0.0))
            zeta = (b - a) / np.where(askew, 2 * c, 1.0)
            tan = np.where(askew, np.copysign(1.0, zeta) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cos = 1 / np.hypot(1.0, tan)
            out[:, p], out[:, q] = cos * (x - tan * y), cos * (tan * x + y)
            places = np.concatenate([places[:1], places[-1:], places[1:-1]])
        if largest <= len(out) * np.finfo(float).eps:
            break
    return out[:, np.argsort(-(out**2).sum(axis=0), kind="stable")[:n]]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, x): the whole numbers of every vector without null, non-finite or huge components."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
    fits = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return rows.filter(fits & (F.size("vector") > 0)).select("id", F.transform("vector", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _totals(rows: DataFrame, width: int, kind: str, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``partial(vectors)``, whose size depends on the vectors' width only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                total = total + partial(_matrix(batch.column(0)[at : at + BLOCK], width)).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = rows.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centre(sums: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Means as whole numbers and what is left of them, between 0 and 1."""
    whole = [s // n for s in sums]
    return np.array(whole, np.int64), np.array([(s - n * w) / n for s, w in zip(sums, whole)])


def fit_whitening(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Learn up to ``components`` components from all vectors.

    Every component c of a vector counts as the whole number
    floor(64 c) + 1000000. Vectors that are null or empty, hold null,
    non-finite or huge (2^46) components, or have another length than most
    take no part; repeated rows count each. Dimensions that do not vary on
    their own give no component, so equal vectors, or none, give none at all.
    """
    rows = _usable(vectors, id_col, vector_col)
    found = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = found
    rows = rows.filter(F.size("x") == width)
    sums = [int(s) for s in _totals(rows, width, "long", lambda x: x.sum(axis=0))]
    whole, rest = _centre(sums, n)

    def scatter(x: np.ndarray) -> np.ndarray:
        # Small whole numbers, so products and their sums are exact in any order.
        centred = (x - whole).astype(float)
        return centred.T @ centred

    # The fractions of the means are centred out of the sums of products.
    covariance = _totals(rows, width, "double", scatter).reshape(width, width) / n - np.outer(rest, rest)
    columns = orthogonal_columns(cholesky(covariance))[:, :components]
    variances = (columns**2).sum(axis=0)
    columns = columns / np.sqrt(variances)
    # Either direction of a component is right; its largest entry is made positive.
    largest = columns[np.abs(columns).argmax(axis=0), np.arange(columns.shape[1])] if columns.size else np.ones(columns.shape[1])
    return Whitening(n, sums, columns * np.sign(largest), variances, float(covariance.trace()))


def _project(x: np.ndarray, model: Whitening, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return ((x - whole) - rest) @ (model.components / np.sqrt(model.variances))


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sums over dimensions of (n x - sum)^2; null where one exceeds a 64-bit integer."""
    apart = model.n * x.astype(float) - np.array(model.sums, float)
    fits = (apart**2).sum(axis=1) < 2.0**62
    exact = np.where(fits[:, None], x, 0) * model.n - np.where(fits[:, None], np.array(model.sums), 0)
    return pa.array((exact**2).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened vectors: rows (id, whitened, deviation), one per vector that :func:`fit_whitening` would use.

    ``whitened`` has one double for each component. ``deviation`` tells how far
    the vector lies from the mean before whitening: the sum over dimensions of
    (n x - sum)^2 as an exact whole number, null beyond 64 bits.
    """
    width = len(model.sums)
    rows = _usable(vectors, id_col, vector_col).filter(F.size("x") == width)
    whole, rest = _centre(model.sums, model.n) if model.n else (None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column(1), width)
                white = _project(x, model, whole, rest)
                ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(white.ravel())), _deviations(x, model)], names=["id", "whitened", "deviation"]
                )

    return rows.mapInArrow(run, f"id {vectors.schema[id_col].dataType.simpleString()}, whitened array<double>, deviation long")


def identity_error(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """Largest absolute entry of the covariance of the whitened vectors less the identity, measured over all of them."""
    width, kept = len(model.sums), len(model.variances)
    if not kept:
        return 0.0
    whole, rest = _centre(model.sums, model.n)

    def scatter(x: np.ndarray) -> np.ndarray:
        white = _project(x, model, whole, rest)
        return white.T @ white

    rows = _usable(vectors, id_col, vector_col).filter(F.size("x") == width)
    return float(np.abs(_totals(rows, width, "double", scatter).reshape(kept, kept) / model.n - np.eye(kept)).max())
