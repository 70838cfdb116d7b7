"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import whitening

SCHEMA = "vec_id long, vector array<long>, deviation string"


def table(spark, x, extra=()):
    return whitening.usable(spark.createDataFrame([(i, v, "own") for i, v in enumerate(x.tolist())] + list(extra), SCHEMA).repartition(5))


@pytest.mark.parametrize("d, k", [(40, 12), (6, 32), (1, 3)])
def test_whitened_vectors_equal_an_eigendecomposition(spark, monkeypatch, d, k):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 50 * d)
    rng = np.random.default_rng(1)
    x = np.floor(64 * rng.normal(size=(700, d)) * np.linspace(1, 2, d)).astype(np.int64) + 1_000_000
    x[100:300] = x[100]  # a frequent vector
    odd = [(None, x[0].tolist(), None), (7, None, None), (8, [], None), (9, [1] * (d + 1), None)]  # the first takes part
    vectors = table(spark, x, odd)
    x = np.vstack([x, x[:1]])
    model = whitening.fit(vectors, k)
    assert model.n == 701 and (model.sums == x.sum(0)).all() and model.identity_error < 1e-9

    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    assert np.allclose(model.eigenvalues, values, rtol=1e-11) and np.allclose(model.explained, values / centred.var(0).sum())
    want = centred @ axes / np.sqrt(values)
    found = whitening.whiten(vectors, model).collect()
    got = np.array([r["whitened"] for r in sorted(found, key=lambda r: (r["vec_id"] is None, r["vec_id"]))])
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-7)
    exact = {r["vec_id"]: int(r["deviation"]) for r in found}
    assert all(exact[i] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0))) for i in (0, 100, 699))


def test_the_filter_finds_close_eigenvalues():
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.normal(size=(90, 90)))[0]
    values = np.concatenate([[50.0], np.linspace(2, 1, 89)])
    passes = []
    found, vectors = whitening.leading_eigenvectors(lambda q: passes.append(q.shape) or (axes * values) @ (axes.T @ q), 90, 20)
    assert np.allclose(found, values[:20], rtol=1e-12) and np.allclose(np.abs((axes[:, :20] * vectors).sum(0)), 1)
    assert len(passes) < 120


def test_large_values_deviate_exactly(spark):
    x = np.array([[10**12, 5], [-(10**12), 6], [3, 7]])
    found = whitening.whiten(table(spark, x), whitening.fit(table(spark, x))).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {i: sum((3 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for i, row in enumerate(x)}


def test_tables_without_variance(spark):
    same = table(spark, np.full((5, 3), 4))
    model = whitening.fit(same)
    assert model.explained == [] and {(len(r["whitened"]), int(r["deviation"])) for r in whitening.whiten(same, model).collect()} == {(0, 0)}
    line = whitening.fit(table(spark, np.arange(12)[:, None] * np.array([[1, 2, 3]])))  # all variance lies on one line
    assert len(line.eigenvalues) == 1
    empty = table(spark, np.zeros((0, 3), int))
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).count() == 0
