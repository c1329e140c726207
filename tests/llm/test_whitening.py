"""Whitening against NumPy in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitening_counts_each_distinct_vector_once(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 8)) * [4, 3, 2, 1, 1, 0.5, 0.5, 0]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "copy") for i in range(200)] + [(0, vectors[0].tolist(), "row twice")]
    odd = [(2000, None, "x"), (2001, [None] + [1.0] * 7, "x"), (2002, [float("nan")] * 8, "x"), (2003, [float("inf")] * 8, "x"), (2004, [], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas()
    assert len(found) == 4 * len(rows) and found.vec_id.max() < 2000

    x = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    first = found[found.vec_id < 300].drop_duplicates(["vec_id", "component"]).sort_values(["component", "vec_id"])
    assert (first.n == len(distinct)).all() and (first.identity_error < 1e-12).all()
    for c in range(4):
        part = first[first.component == c + 1]
        expected = (x - distinct.mean(0)) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        assert min(np.abs(part.whitened - expected).max(), np.abs(part.whitened + expected).max()) < 1e-11
        assert np.allclose(part.explained, values[-1 - c] / values.sum(), rtol=1e-12)
        assert part.deviation.tolist() == ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_varies(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 2 * sum(r[1] is not None for r in rows)
    assert all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in found)


def test_deviation_beyond_a_long_is_null(spark):
    found = whiten(spark.createDataFrame([(1, [1e12, 0.0], ""), (2, [0.0, 1.0], ""), (3, [0.0, 1.0], "")], SCHEMA)).collect()
    assert {r["vec_id"]: r["deviation"] for r in found} == {1: None, 2: None, 3: None}


@pytest.mark.parametrize("values", [np.linspace(1, 100, 64), np.ones(64), np.concatenate([np.zeros(30), np.linspace(1, 5, 34)]),
                                    np.concatenate([np.full(20, 5.0), 5 + 1e-9 * np.arange(10), np.linspace(6, 100, 34)])])
def test_eigenvectors_also_where_eigenvalues_cluster(values):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    a = (basis * values) @ basis.T
    a = (a + a.T) / 2
    found, vectors = refined_eigenvectors(a)
    assert (np.diff(found) <= 1e-12).all() and np.abs(np.sort(found) - np.sort(values)).max() < 1e-12 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(64)).max() < 1e-14
    assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * values.max()
