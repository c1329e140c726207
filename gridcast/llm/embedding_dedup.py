"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored
from gridcast.llm.vectors import matrix, unit, usable

# Reference points: about the square root of the number of vectors, between these bounds.
FEWEST_REFERENCES, MOST_REFERENCES = 64, 1024
# Reference points closer than this cosine, seen from the sample's mean, are one; else those in a dense spot would crowd out the others.
REFERENCES_APART = 0.5
# Nearest reference points that describe a vector, and how many two vectors must share to be compared.
DESCRIBED_BY, SHARED = 6, 2
# Vectors that one task compares with each other; longer lists are split.
BLOCK = 2000


def reference_points(sample: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the sample's unit vectors, and the directions from there to up to ``most`` of them, no two close together.

    Many text models give all vectors a common direction; taking the mean off leaves what tells them apart.
    """
    mean = sample.mean(0)
    away = sample - mean
    spread = np.abs(away).max(1) > 1e-9
    if not spread.any():  # all alike
        return np.zeros_like(mean), sample[:1]
    away = unit(away[spread])
    chosen = away[:1]
    for v in away[1:]:
        if len(chosen) == most:
            break
        if (chosen @ v).max() < REFERENCES_APART:
            chosen = np.vstack([chosen, v])
    return mean, chosen


def nearest_references(vectors: np.ndarray, mean: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The reference points that describe each unit vector, nearest first."""
    return np.argsort(-((vectors - mean) @ points.T), 1, kind="stable")[:, :DESCRIBED_BY].astype(np.int32)


def compare_listed(vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, crossing: bool, reference: int, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the vectors on the list of ``reference``: linked copies of each, and the first member it is connected to.

    A pair on several lists counts on that of its first shared reference only.
    """
    points, described = np.unique(nearest, return_inverse=True)
    has = np.zeros((len(vectors), len(points)), np.float32)
    np.put_along_axis(has, described.reshape(nearest.shape), 1, 1)
    earlier = has[:, points < reference]
    pair = (has @ has.T >= SHARED) & (earlier @ earlier.T == 0)
    if crossing:
        pair &= second[:, None] != second
    np.fill_diagonal(pair, False)
    linked = pair & (vectors @ vectors.T >= cosine)
    group, before = np.arange(len(vectors)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group, len(group)).min(1))
    return linked @ copies, group


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links the vectors of equal labels whose cosine is at least ``cosine``.

    Returns for each row of ``vectors`` (``vec_id, label, embedding``):
    ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether it is the row's
    own).  Null labels, and vectors that are null, zero or hold a null or
    non-finite component, link with nothing.  Vectors of different lengths
    don't link.

    Rows that repeat a vec_id count as other vectors: they link with each other.

    Equal vectors are one class with a number of copies.  A class is described
    by its nearest reference points, taken from a bounded sample, and entered
    in the list of each; classes on one list that share enough references are
    compared in double precision.
    """
    vectors = vectors.selectExpr("cast(vec_id as long) vec_id", "label", "embedding")
    key = ["label", "embedding"]
    sound = vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = stored(sound.groupBy(*key).agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    most = int(min(max(classes.count() ** 0.5, FEWEST_REFERENCES), MOST_REFERENCES))
    sample = classes.orderBy(F.xxhash64("class"), "label").limit(8 * most).select("embedding").toArrow().column(0)
    lengths = np.asarray(sample.combine_chunks().value_lengths()) if len(sample) else np.empty(0)
    references = {int(n): reference_points(unit(matrix(sample.filter(pa.array(lengths == n)))), most) for n in np.unique(lengths)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                rows = unit(matrix(part.column("embedding")))
                if int(n) in references:
                    mean, points = references[int(n)]
                else:  # a length so rare that the sample missed it
                    mean, points = np.zeros(n), unit(np.random.default_rng(int(n)).normal(size=(FEWEST_REFERENCES, int(n))))
                nearest = nearest_references(rows, mean, points)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * nearest.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("class", "label", "copies", "embedding")), pa.array(np.full(len(rows), n, np.int32)), pa.ListArray.from_arrays(offsets, pa.array(nearest.reshape(-1)))],
                    ["class", "label", "copies", "embedding", "length", "nearest"],
                )

    types = dict(classes.dtypes)
    schema = f"class long, label {types['label']}, copies long, embedding {types['embedding']}, length int, nearest array<int>"
    described = stored(classes.mapInArrow(describe, schema), "described-vectors")
    place = ["label", "length", "reference"]
    listed = described.select("*", F.explode("nearest").alias("reference"))
    blocks = listed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    paired = listed.join(stored(blocks, "lists"), place).withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    paired = paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")

    def compare(table: pa.Table) -> pa.Table:
        low, high, reference = (table.column(c)[0].as_py() for c in ("low", "high", "reference"))
        nearest = matrix(table.column("nearest")).astype(np.int64)
        second, copies = np.asarray(table.column("own")) == high, np.asarray(table.column("copies"))
        if nearest.shape[1] < SHARED:  # vectors so short that there is but one reference point
            nearest = np.hstack([nearest, nearest + 1])
        links, group = compare_listed(unit(matrix(table.column("embedding"))), nearest, second, low != high, reference, copies, cosine)
        ids, found = np.asarray(table.column("class")), links > 0
        return pa.table({"a": ids[found], "b": ids[group[found]], "links": links[found].astype(np.int64)})

    links = stored(paired.groupBy(*place, "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    linked = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    groups = connected_components(links).select(F.col("node").alias("class"), "component")
    found = classes.join(linked, "class", "left").join(groups, "class", "left")
    found = stored(found.select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")), "vector-groups")
    rows = vectors.join(found, key, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
