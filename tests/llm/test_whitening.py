"""Whitening against a plain eigendecomposition, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from prefspark.llm.whitening import fit_whitening, refined_eigenvectors, usable_vector

RNG = np.random.default_rng(4)


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(RNG.normal(size=(size, size)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(5, 1, 12), np.array([3.0, 3, 3, 1, 1, 0]), np.array([2, 2 - 1e-9, 2 - 2e-9, 1, 1e-7, 1e-9]),
    np.ones(5), np.zeros(4), np.array([7.0]), np.geomspace(1e6, 1e-3, 20)], ids=lambda v: f"{len(v)} values")
def test_refined_to_double_precision(values):
    turn = rotation(len(values))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() < 4e-15 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 4e-15 * scale


def test_whitened_vectors_are_uncorrelated(spark):
    data = np.floor(RNG.normal(size=(500, 6)) @ rotation(6) * [90, 60, 40, 20, 9, 3]).astype(int) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(900, None, "x"), (7, data[7].tolist(), "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>, n string").repartition(7)
    model = fit_whitening(vectors, "v", components=4)
    fitted = np.vstack([data, data[7]])
    assert model.n == 501 and [Fraction(int(s)) for s in model.sums] == [Fraction(int(s)) for s in fitted.sum(axis=0)]
    values, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (data - fitted.mean(axis=0)) @ components[:, :1:-1] / np.sqrt(values[:1:-1])
    found = {r["vec_id"]: r["white"] for r in model.apply(vectors, "v", "white").collect()}
    assert found.pop(900) == [None] * 4
    white = np.array([found[i] for i in range(500)])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-9
    assert model.identity_error < 1e-12
    assert np.allclose(model.explained, values[:1:-1] / values.sum(), rtol=1e-12)


def test_odd_vectors(spark):
    schema = "vec_id long, v array<float>"
    rows = spark.createDataFrame([
        (1, [1.0, 2.0]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [1.0, float("-inf")]), (5, None),
        (6, [3.0, 2.0])], schema)
    usable = rows.where(usable_vector(F.col("v")))
    assert {r["vec_id"] for r in usable.collect()} == {1, 6}
    model = fit_whitening(usable, "v")
    white = {r["vec_id"]: r["whitened"] for r in model.apply(usable, "v").collect()}
    assert sorted(w[0] for w in white.values()) == [-1, 1] and {w[1] for w in white.values()} == {None}
    empty = fit_whitening(rows.limit(0), "v")
    assert (empty.n, empty.components.size) == (0, 0)
    assert empty.apply(rows.limit(0), "v").count() == 0
    with pytest.raises(ValueError, match="length"):
        fit_whitening(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema), "v")
