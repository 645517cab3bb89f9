"""Whitening of embeddings: uncorrelated components of equal variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Refinement steps at most; each about doubles the number of right digits.
STEPS = 12


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (
        F.abs(c) == float("inf"))), F.lit(False))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision.

    Starts from single-precision eigenvectors and corrects all of them at once
    by the iteration of Ogita and Aishima (2018), which consists of matrix
    products, here in extended precision. Eigenvalues too close for it are
    handled as a cluster: the matrix is restricted to their common subspace,
    shifted by their mean and solved there.
    """
    size = len(matrix)
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = np.linalg.norm(a.astype(np.float64))
    one, before = np.eye(size, dtype=np.longdouble), np.inf
    for _ in range(STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = float(np.linalg.norm((s - np.diag(values)).astype(np.float64)))
        close = 2 * (off + norm * float(np.linalg.norm(r.astype(np.float64))))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        edges = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for some in np.split(np.arange(size), edges):
            if len(some) > 1:
                part = x[:, some]
                inner = part.T @ (a @ part - values[some].mean() * part)
                high = np.abs(inner).max()
                if high:
                    turn = np.linalg.eigh(((inner + inner.T) / (2 * high)).astype(np.float64))[1][:, ::-1]
                    x[:, some] = part @ turn.astype(np.longdouble)
        if off >= before / 2 and off < 1e-12 * norm:
            break
        before = off
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation.

    ``n`` vectors with the entries' ``sums`` were fitted. ``components`` holds a
    unit eigenvector of their covariance per column, ``variances`` the variance
    along each and ``explained`` its share of the total. ``identity_error`` is
    the largest absolute entry of the whitened vectors' covariance minus the
    identity, over the components that have any variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @property
    def projection(self) -> np.ndarray:
        """Columns that turn a centred vector into its whitened values; NaN without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, self.components / np.sqrt(self.variances), np.nan)

    def apply(self, rows: DataFrame, vector: str, into: str = "whitened") -> DataFrame:
        """``rows`` with one more column: the whitened values of each vector.

        A component without variance has null; a null vector gives null.
        """
        mean, projection = self.sums / max(self.n, 1), self.projection
        kept = [c for c in rows.columns if c != into]
        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(kept.index(vector))
                there = np.asarray(column.is_valid())
                values = np.full((len(batch), projection.shape[1]), np.nan)
                if there.any():
                    values[there] = (_matrix(column) - mean) @ projection
                flat = pa.array(values.ravel(), from_pandas=True)
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * projection.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, flat)],
                                                 [*kept, into])

        return rows.select(*kept).mapInArrow(project, f"{schema}, `{into}` array<double>")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors that aren't null, one a row."""
    there = len(vectors) - vectors.null_count
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(there, -1)


def fit_whitening(rows: DataFrame, vector: str, components: int = 8) -> Whitening:
    """Fit the leading components of all vectors in a column of number arrays.

    Vectors must be of one length, without null or non-finite entries (see
    :func:`usable_vector`); null ones are left out. Two passes: exact sums (whole
    numbers stay whole), then the covariance of the centred vectors. Every task
    sends one sum per pair of entries, whatever its number of rows, and only the
    covariance, whose size is that of one vector squared, reaches the driver. An
    empty table gives a model without components; equal vectors have no variance.
    """
    vectors = rows.select(F.col(vector).alias("v")).where("v IS NOT NULL")
    whole = rows.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + _matrix(batch.column(0)).sum(
                    axis=0, dtype=np.int64 if whole else np.float64)
        if n:
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(np.arange(len(total)), pa.int32()),
                "n": pa.array(np.full(len(total), n), pa.int64()), "total": pa.array(total)})

    summed = vectors.mapInArrow(sums, f"place int, n long, total {'long' if whole else 'double'}").groupBy(
        "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    if not summed:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
    if len({r["n"] for r in summed}) > 1:
        raise ValueError("vectors differ in length")
    n, total, size = summed[0]["n"], np.array([r["total"] for r in summed]), len(summed)
    mean, upper = total / n, np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - mean
                found += centred.T @ centred
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(np.arange(len(upper[0])), pa.int32()), "product": pa.array(found[upper])})

    products_ = vectors.mapInArrow(products, "place int, product double").groupBy("place").agg(
        F.sum("product").alias("product")).toPandas().sort_values("place")
    covariance = np.zeros((size, size))
    covariance[upper] = products_["product"].to_numpy() / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, vectors_ = refined_eigenvectors(covariance)
    # What rounding leaves of a variance of zero counts as zero.
    values = np.where(values > values.max(initial=0) * size * 1e-15, values, 0.0)
    trace = np.trace(covariance)
    k = min(components, size)
    model = Whitening(n, total, vectors_[:, :k], values[:k], values[:k] / trace if trace > 0 else values[:k], None)
    used = model.projection[:, values[:k] > 0]
    error = np.abs(used.T @ covariance @ used - np.eye(used.shape[1])).max(initial=0)
    return Whitening(n, total, model.components, model.variances, model.explained, float(error))
