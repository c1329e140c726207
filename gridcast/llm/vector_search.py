"""Nearest neighbours by cosine with a vantage-point tree for each shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.vectors import matrix, unit, usable

SHARD_VECTORS, BLOCK_QUERIES, LEAF = 20_000, 5_000, 200


@dataclass
class Node:
    """A leaf with its points, or a vantage point with the points inside and outside a radius."""

    points: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build_tree(vectors: np.ndarray, points: np.ndarray) -> Node:
    """The tree over the rows ``points`` of unit vectors; distances are those of the chord."""
    if len(points) <= LEAF:
        return Node(points)
    vantage = vectors[points[len(points) // 2]]
    distance = np.sqrt(np.maximum(2 - 2 * (vectors[points] @ vantage), 0))
    radius = float(np.median(distance))
    near = distance <= radius
    if near.all():
        return Node(points)
    return Node(points, vantage, radius, build_tree(vectors, points[near]), build_tree(vectors, points[~near]))


class TreeSearch:
    """Searches one tree for many queries at once.

    A branch is passed over when no point in it can be nearer than
    ``relaxation`` times the distance of the k-th found so far: at 1 the search
    is exact, below it faster and less complete.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, relaxation: float) -> None:
        self._vectors, self._ids, self._queries, self._query_ids, self._relaxation = vectors, ids, queries, query_ids, relaxation
        self.score, self.found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._visit(build_tree(vectors, np.arange(len(vectors))), np.arange(len(queries)))

    def _visit(self, node: Node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if node.vantage is None:
            self._scan(node.points, asked)
            return
        gap = np.sqrt(np.maximum(2 - 2 * (self._queries[asked] @ node.vantage), 0)) - node.radius
        for first, second, here in ((node.inside, node.outside, gap <= 0), (node.outside, node.inside, gap > 0)):
            self._visit(first, asked[here])
            reach = np.sqrt(np.maximum(2 - 2 * self.score[asked[here], -1], 0))
            self._visit(second, asked[here][np.abs(gap[here]) <= self._relaxation * reach + 1e-9])

    def _scan(self, points: np.ndarray, asked: np.ndarray) -> None:
        # Rounded, so that equal vectors tie and the smaller id wins.
        score = (self._queries[asked] @ self._vectors[points].T).round(13)
        score[self._query_ids[asked][:, None] == self._ids[points]] = -np.inf
        better = score.max(1) >= self.score[asked, -1]
        asked, score = asked[better], score[better]
        found = np.hstack([self.found[asked], np.broadcast_to(points, score.shape)])
        score = np.hstack([self.score[asked], score])
        order = np.lexsort((self._ids[found], -score), axis=1)[:, : self.score.shape[1]]
        self.score[asked] = np.take_along_axis(score, order, 1)
        self.found[asked] = np.take_along_axis(found, order, 1)


def _copies_that_matter(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that have more than k equal rows of smaller id: no result can hold them."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.reshape(-1)))
    same = same.reshape(-1)[order]
    place = np.arange(len(same)) - np.searchsorted(same, same)
    return order[place <= k]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0) -> DataFrame:
    """Finds for each query its ``k`` nearest vectors by cosine, other than the row of the same id.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id, rank``
    (from 1), ``vec_id, score``; ties go to the smaller id, and a query with
    fewer candidates gets them all.  Vectors that are null, zero or hold null
    or non-finite components, and rows with null ids, take no part; neither do
    candidates of another length than the query's.

    Vectors are dealt to shards and queries to blocks, both of bounded size; a
    task searches one shard's tree for one block.
    """
    ready = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"))
    vectors, queries = ready(vectors), ready(queries)
    shards, blocks = vectors.count() // SHARD_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    dealt = lambda own, n, other, m: (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))
    place = ["length", "shard", "block"]
    left = vectors.select("*", *dealt("shard", shards, "block", blocks)).groupBy(*place)
    right = queries.select("*", *dealt("block", blocks, "shard", shards)).groupBy(*place)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not candidates.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, rows = np.asarray(candidates.column("vec_id")), matrix(candidates.column("embedding"))
        kept = _copies_that_matter(rows, ids, k)
        ids, rows = ids[kept], rows[kept]
        query_ids, wanted = np.asarray(asked.column("vec_id")), matrix(asked.column("embedding"))
        units, wanted_units = unit(rows), unit(wanted)
        search = TreeSearch(units, ids, wanted_units, query_ids, k, relaxation)
        q, rank = np.nonzero(search.score > -np.inf)
        found = search.found[q, rank]
        return pa.table({"query_id": query_ids[q], "vec_id": ids[found], "score": (wanted_units[q] * units[found]).sum(1)})

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
