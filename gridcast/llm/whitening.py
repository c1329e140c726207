"""Whitening of embeddings: leading components of their covariance, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

# Corrections of the eigenvectors at most; each about doubles the number of right digits.
REFINEMENTS = 12
_LONG_MAX = 2**63 - 1


def _norm(a: np.ndarray) -> float:
    return float(np.sqrt((a * a).sum()))


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues, grouped where neighbours in order are closer than ``gap``."""
    order = np.argsort(values)
    return np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One step of Ogita and Aishima: better eigenvectors, eigenvalues, the gap below which they count as equal, the change."""
    overlap = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(overlap))
    gap = 2 * (_norm(s - np.diag(values)) + _norm(a) * _norm(overlap))
    apart = values[None, :] - values[:, None]
    far = np.abs(apart) > gap
    change = np.where(far, (s + values[None, :] * overlap) / np.where(far, apart, 1), overlap / 2)
    return x + x @ change, values, gap, _norm(change)


def refined_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Single precision gives the start.  Each refinement is a few matrix products
    in higher precision (Ogita and Aishima 2018, 2019).  Where eigenvalues are
    too close for that, the products only find the space that their vectors
    span; the small problem inside that space is then solved by itself.
    """
    scale = float(np.abs(a).max()) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(REFINEMENTS):
        x, values, gap, change = _corrected(a, x)
        for near in _clusters(values, gap):
            if len(near) > 1:
                basis = np.linalg.qr(x[:, near])[0]
                centre = values[near].mean()
                inner = basis.T @ (a @ basis - centre * basis)
                x[:, near] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if change < 1e-14 * len(a):
            break
    # The last step works in extended precision, where the machine has it.
    wide = a.astype(np.longdouble)
    better, values, gap, _ = _corrected(wide, x.astype(np.longdouble))
    better += better @ (np.eye(len(a)) - better.T @ better) / 2  # unit length and right angles once more
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), better[:, order].astype(np.float64)


def _sums(rows: DataFrame, summarize: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Adds up ``summarize(matrix)`` (a flat array) over all matrices of ``rows.x``.

    Each task sends one array, whose entries are added up separately, so
    neither the number of tasks nor the dimension gathers in one place.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = summarize(np.asarray(batch.column(0).flatten(), np.int64).reshape(batch.num_rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["sums"])

    parts = rows.select("x").mapInArrow(partial, f"sums array<{kind}>").select(F.posexplode("sums"))
    added = parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toArrow()
    return np.asarray(added.column("total").combine_chunks())


def _squared_distances(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Sum of (n x - total)^2 for each row, exact; null beyond a long."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(total).max())
    if largest**2 * len(total) <= _LONG_MAX:
        return pa.array(((n * x - total) ** 2).sum(1), pa.int64())
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(1)
    return pa.array([d if d <= _LONG_MAX else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 4, levels: int = 256) -> DataFrame:
    """Whitens ``vectors`` (``vec_id, embedding``), all of one length, along their leading components.

    Vectors are rounded down to whole ``levels`` of a unit, x = floor(levels *
    component), so that sums are exact.  Mean and covariance are those of the
    distinct x, so copies don't pull them.  Returns a row for each vector and
    component (1 has the largest variance): ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    ``n`` counts the distinct vectors and ``deviation`` is the squared distance
    from their mean times n squared, exact, or null where it exceeds a long.
    ``whitened`` is the centred vector along the component over the component's
    standard deviation; null where nothing varies.  ``explained`` is the
    component's share of the variance.  ``identity_error`` is the largest
    difference between the covariance of ``whitened``, measured over the
    distinct vectors, and the identity.

    Vectors that are null, empty or hold null or non-finite components are left
    out.  Repeated rows and null ids are kept like any row.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    whole = kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: F.floor(c.cast("double") * levels)).alias("x"))
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)

    total = _sums(distinct, lambda x: x.sum(0), "long")
    mean, dimension = total / n, len(total)
    upper = np.triu_indices(dimension)
    covariance = np.zeros((dimension, dimension))
    covariance[upper] = _sums(distinct, lambda x: ((x - mean).T @ (x - mean))[upper], "double") / n
    covariance += np.triu(covariance, 1).T
    values, directions = refined_eigenvectors(covariance)

    components = min(components, dimension)
    varies = values[:components] > values[0] * dimension * np.finfo(np.float64).eps
    scaled = directions[:, :components] / np.sqrt(np.where(varies, values[:components], 1))
    explained = values[:components] / (np.trace(covariance) or 1)
    products = _sums(distinct, lambda x: (((x - mean) @ scaled).T @ ((x - mean) @ scaled)).ravel(), "double") / n
    error = np.abs(products.reshape(components, components) - np.eye(components))[np.ix_(varies, varies)].max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("x").flatten(), np.int64).reshape(-1, dimension)
            rows, component = np.repeat(np.arange(len(x)), components), np.tile(np.arange(components), len(x))
            whitened = ((x - mean) @ scaled).ravel()
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(rows)),
                "component": pa.array(component + 1, pa.int32()),
                "n": pa.array(np.full(len(rows), n), pa.int64()),
                "deviation": _squared_distances(x, n, total).take(pa.array(rows)),
                "whitened": pa.array(whitened, mask=~varies[component]),
                "explained": pa.array(explained[component]),
                "identity_error": pa.array(np.full(len(rows), error)),
            })

    return whole.mapInArrow(project, schema)
