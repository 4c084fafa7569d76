"""Whitened vectors against eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from plancast.llm import whitening


def direct(vectors: dict[int, list[float]]):
    """Whole numbers, covariance and its eigenvectors with NumPy's own solver."""
    x = np.array([np.floor(np.array(v) * 64) + 1_000_000 for v in vectors.values()])
    covariance = np.cov(x.T, bias=True)
    values, columns = np.linalg.eigh(covariance)
    return x.astype(np.int64), values[::-1], columns[:, ::-1], covariance.trace()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vectors_of_the_tables_are_whitened(spark, request, folder):
    table = spark.read.parquet((request.getfixturevalue("sf001" if folder == "sf0.01" else "odd_dir")) + "/embeddings.parquet")
    vectors = [(r.vec_id, [float(c) for c in r.embedding]) for r in table.collect() if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x, values, columns, total = direct(dict(enumerate(v for _, v in vectors)))
    model = whitening.fit_whitening(table)
    assert model.n == len(x) and model.sums == x.sum(axis=0).tolist()
    assert model.variances == pytest.approx(values[:32]) and model.total == pytest.approx(total)
    # Each component is the same up to its sign; close eigenvalues would need more care.
    assert np.abs((model.components * columns[:, :32]).sum(axis=0)) == pytest.approx(np.ones(32), abs=1e-6)
    rows = sorted((r.id, r.deviation, r.whitened) for r in whitening.whiten(table, model).collect())
    white = (x - x.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    want = sorted(zip((i for i, _ in vectors), ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist(), white.tolist()))
    assert [r[:2] for r in rows] == [w[:2] for w in want]
    assert np.array([r[2] for r in rows]) == pytest.approx(np.array([w[2] for w in want]), abs=1e-8)
    assert np.cov(np.array([r[2] for r in rows]).T, bias=True) == pytest.approx(np.eye(32), abs=1e-9)
    assert whitening.identity_error(table, model) < 1e-9


def test_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=5).tolist() for i in range(40)}
    odd = [None, [], [1.0], [float("nan")] * 5, [float("inf")] * 5, [None] + [1.0] * 4, [1e300] * 5]
    rows = [(i, v, "x", 1) for i, v in [*good.items(), *enumerate(odd, start=100)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, id int").repartition(7)
    model = whitening.fit_whitening(table)
    assert model.n == 40 and len(model.variances) == 5
    assert {r.id for r in whitening.whiten(table, model).collect()} == set(good)
    again = whitening.fit_whitening(table.coalesce(1))
    assert all(np.array_equal(a, b) for a, b in zip(model, again))


def test_dimensions_that_depend_on_others_give_no_component(spark):
    rows = [(k, [k / 4.0, k / 2.0, 3.0]) for k in range(20)]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table)
    assert model.n == 40 and len(model.variances) == 1 and model.variances[0] == pytest.approx(model.total)
    flat = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(flat, whitening.fit_whitening(flat)).collect()] == [[]] * 3
    none = whitening.fit_whitening(flat.limit(0))
    assert none.n == 0 and whitening.whiten(flat.limit(0), none).count() == 0 and whitening.identity_error(flat, none) == 0


def test_factors_of_a_scatter_matrix():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 24, 33):
        x = rng.normal(size=(3 * n, n)) * np.geomspace(1, 1e-3, n)
        scatter = x.T @ x
        factor = whitening.cholesky(scatter)
        assert factor @ factor.T == pytest.approx(scatter, abs=1e-12 * scatter.max())
        columns = whitening.orthogonal_columns(factor)
        values = np.linalg.eigvalsh(scatter)[::-1]
        assert columns.T @ columns == pytest.approx(np.diag(values), abs=1e-12 * values[0])


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(2**40, [0], np.ones((1, 1)), np.ones(1), 1.0)
    assert whitening._deviations(np.array([[3], [2**20]]), model).to_pylist() == [None, None]
    assert whitening._deviations(np.array([[3]]), model._replace(n=10)).to_pylist() == [900]
