"""Embedding operators against brute force, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.llm import embedding_dedup, vector_search
from gridcast.llm.embedding_dedup import near_duplicate_vectors
from gridcast.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [*(centres[i % 40] + rng.normal(0, 0.05, 16) for i in range(300)), *centres[:20], *([centres[0]] * 30)]
    rows = [(i, i % 2 if i % 40 else 1, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    return rows + [(1000 + i, 1, v) for i, v in enumerate(odd)] + [(1100, None, rows[0][2])]


def units(rows):
    sound = [r for r in rows if r[2] and None not in r[2] and np.isfinite(r[2]).all() and np.any(r[2])]
    matrix = np.array([r[2] for r in sound])
    return sound, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [2000, 7])
def test_links_against_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    sound, matrix = units(rows)
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for i, a in enumerate(sound):
        for j, b in enumerate(sound):
            if i != j and a[1] == b[1] is not None and matrix[i] @ matrix[j] >= 0.98:
                links[a[0]] += 1
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {i: (links[i], group[i], group[i] == i) for i in links}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_against_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "LEAF", 10)
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 5 = 0"), k=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    sound, matrix = units(rows)
    ids = np.array([r[0] for r in sound])
    expected = {}
    for i in np.flatnonzero(ids % 5 == 0):
        score = (matrix @ matrix[i]).round(12)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        expected[ids[i]] = {k + 1: ids[j] for k, j in enumerate(order)}
    assert got == expected
    assert nearest_vectors(table.limit(0), table).count() == 0
