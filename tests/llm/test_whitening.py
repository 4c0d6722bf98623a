"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.rows import stored_documents
from tidemark.llm import tables, whitening


def test_factor_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (5, 5), (8, 3), (33, 33)):
        root = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-2, 2, rank)
        matrix = root @ root.T
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-12 * matrix.max())
        columns = whitening.orthogonal_columns(factor)
        values = np.sort((columns ** 2).sum(axis=0))[::-1][:rank]
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * matrix.max())
    assert whitening.pivoted_cholesky(np.zeros((4, 4))).shape == (4, 0)


def grid(vectors) -> list[list[int]]:
    return [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors]


def test_stored_embeddings(spark):
    folder = stored_documents("sf0.01")
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: v for i, v in vectors.items()
              if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array(grid(usable.values()), np.float64)
    apart = x - x.mean(axis=0)
    values, columns = np.linalg.eigh(apart.T @ apart / len(x))
    values, columns = values[::-1], columns[:, ::-1]
    want = apart @ columns[:, :8] / np.sqrt(values[:8])
    rows = tables.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * len(usable) and {r["n"] for r in rows} == {len(usable)}
    got = {(r["vec_id"], r["component"]): r["whitened"] for r in rows}
    made = np.array([[got[i, k] for k in range(1, 9)] for i in usable])
    signs = np.sign((made * want).sum(axis=0))
    assert np.allclose(made * signs, want, atol=1e-7)
    explained = {r["component"]: r["explained"] for r in rows}
    assert np.allclose([explained[k] for k in range(1, 9)], values[:8] / values.sum(), rtol=1e-9)
    assert len({r["identity_error"] for r in rows}) == 1 and rows[0]["identity_error"] < 1e-9
    whole, n = grid(usable.values()), len(usable)
    sums = [sum(column) for column in zip(*whole, strict=True)]
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True))
                  for i, v in zip(usable, whole, strict=True)}
    assert all(r["deviation"] == deviations[r["vec_id"]] for r in rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, -2.0]), (None, [0.0, 5.0]), (4, None), (5, []),
            (6, [1.0, None]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [1.0, 2.0, 3.0]), (10, [1e300, 1.0])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, v array<double>, whitened string")
    model = whitening.fit(df, "v")
    assert model.n == 4 and len(model.eigenvalues) == 2
    found = whitening.whiten(df, "v", model).collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 1, 1, 2]
    made = np.array([r["whitened"] for r in found])
    assert np.allclose(made.T @ made / 4, np.eye(2)) and whitening.identity_error(df, "v", model) < 1e-12
    assert whitening.fit(df.limit(0), "v") is None and whitening.fit(df.where("vec_id = 5"), "v") is None


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    model = whitening.fit(df, "v")
    found = whitening.whiten(df, "v", model).collect()
    assert [(r["whitened"], r["deviation"]) for r in found] == [([], 0), ([], 0)]
    assert whitening.identity_error(df, "v", model) == 0


def test_large_deviations_are_exact():
    model = whitening.Whitening(10 ** 9, [0, 0], np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[3, 4], [10 ** 6, 0]])) == [25 * 10 ** 18, 10 ** 30]
