"""Whitening of embeddings by shifted Cholesky QR.

Centred vectors are the rows of a tall matrix A.  A pass over the table sums the Gram matrix of the
rows; its Cholesky factor R turns them into nearly orthonormal columns Q by a triangular solve.
The first factor is taken of a slightly shifted matrix, which always exists.  Passes repeat on Q
until its Gram matrix is close to the identity, and the factors multiply to the R of A = QR.  The singular vectors
and values of R, a matrix as small as the vectors are long, are those of A.

Only matrices of that size leave the tasks; rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import settled

COMPONENTS = 8
#: Entries become whole numbers: so many steps to 1, and an offset.
STEPS, OFFSET = 1024, 100_000
#: Rows that are solved at a time.
ROWS = 4096
#: Passes at most; two do for ordinary data.
PASSES = 5
#: Components with a smaller share of the first one's variance are rounding noise.
NEGLIGIBLE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors: exact ``sums`` by dimension, and the components as columns, largest first."""

    n: int
    sums: np.ndarray
    #: Takes centred rows to components of unit variance.
    projection: np.ndarray
    #: Each component's share of the variance.
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def usable(batch: pa.RecordBatch, length: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors of the rows whose vector has no null, NaN or infinite entry, by length."""
    sizes = pc.fill_null(pc.list_value_length(batch["vector"]), 0)
    for size in [length] if length else pc.unique(sizes).to_pylist():
        if not size:
            continue
        some = batch.filter(pc.equal(sizes, size))
        for i in range(0, len(some), ROWS):
            part = some.slice(i, ROWS)
            values = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            fine = np.isfinite(values).all(1)
            yield part["id"].filter(pa.array(fine)), np.floor(STEPS * values[fine]).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for _, x in usable(batch):
            n, total = totals.get(x.shape[1], (0, 0))
            totals[x.shape[1]] = n + len(x), total + x.sum(0)
    for size, (n, total) in totals.items():
        yield pa.RecordBatch.from_pydict({"size": [size] * size, "dim": range(size), "n": [n] * size, "total": pa.array(total)})


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q R = ``rows`` for an upper triangular R, column by column."""
    left = np.ascontiguousarray(rows.T)
    for j in range(len(factor)):
        left[j] = (left[j] - factor[:j, j] @ left[:j]) / factor[j, j]
    return left.T


def _gram(vectors: DataFrame, length: int, made: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors x of the outer product of ``made(x)`` with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, x in usable(batch, length):
                q = made(x)
                total = total + q.T @ q
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"dim": range(len(total)), "line": total.tolist()})

    lines = vectors.mapInArrow(run, "dim long, line array<double>")
    summed = lines.groupBy("dim").agg(Summarizer.sum(array_to_vector("line")).alias("line")).orderBy("dim").collect()
    return np.array([r.line.toArray() for r in summed])


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a Gram matrix with ``shift`` added to its diagonal."""
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def _vectors(rows: DataFrame, column: str, key: str | None = None) -> DataFrame:
    return rows.select((F.col(key) if key else F.lit(0)).alias("id"), F.col(column).alias("vector"))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """Find the principal components of all usable vectors; None when there are none.

    Vectors of another length than most are left out.
    """
    vectors = _vectors(rows, column)
    sums = settled(
        vectors.mapInArrow(_sums, "size long, dim long, n long, total long").groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
        "whitening",
    )
    most = sums.where("dim = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None or not most["n"]:
        return None
    n, length = most["n"], most["size"]
    total = np.array([r.total for r in sums.where(F.col("size") == length).orderBy("dim").collect()])
    mean = total / n
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = x - mean
        for factor in factors:
            q = solved(q, factor)
        return q

    rounding = np.finfo(float).eps / 2
    for _ in range(PASSES):
        gram = _gram(vectors, length, orthogonal)
        size = np.linalg.eigvalsh(gram)
        if size[-1] <= 0:
            break
        done = bool(factors) and size[0] > 0.5
        factors.append(_cholesky(gram, 0 if done else 11 * length * (n + length + 1) * rounding * size[-1]))
        # directions without any variance never become orthonormal; they stay at nothing
        if done or (len(factors) > 1 and np.all((size > 0.5) | (size < 1e-8))):
            break
    if not factors:
        return Whitening(n, total, np.zeros((length, 0)), np.zeros(0))
    whole = np.eye(length)
    for factor in factors:
        whole = factor @ whole
    _, values, directions = np.linalg.svd(whole)
    kept = np.flatnonzero(values**2 > NEGLIGIBLE * values[0] ** 2)[:components]
    return Whitening(n, total, directions[kept].T * (np.sqrt(n) / values[kept]), values[kept] ** 2 / np.sum(values**2))


def whiten(rows: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1.

    Returns the ``key``, ``component``, ``n`` (vectors of the fit), ``deviation`` (the exact squared distance from the
    mean, times n squared; null where no long holds it), ``whitened`` (the component at unit variance), ``explained``
    and ``identity_error`` (how far the covariance of all whitened vectors is from the identity at most).

    Rows whose vector is null, empty, of another length than most, or has a null, NaN or infinite entry are
    left out.  Repeated rows each come back and weigh in the fit.  Without variance there are no components and no rows.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if model is None or not len(model.explained):
        return rows.sparkSession.createDataFrame([], schema)
    vectors, length, parts = _vectors(rows, column, key), len(model.sums), len(model.explained)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - model.mean) @ model.projection

    # a last column of ones gives the sums, and with them what is left of the means
    moments = _gram(vectors, length, lambda x: np.column_stack([project(x), np.ones(len(x))])) / model.n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    error = float(np.abs(covariance - np.eye(parts)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in usable(batch, length):
                apart = model.n * x - model.sums
                too_large = (apart.astype(float) ** 2).sum(1) > 9e18
                size = len(x)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.repeat(np.arange(size), parts))), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * parts, model.n)), pa.array(np.repeat((apart**2).sum(1), parts), mask=np.repeat(too_large, parts)),
                     pa.array(project(x).ravel()), pa.array(np.tile(model.explained, size)), pa.array(np.full(size * parts, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(run, schema)
