"""Bounded samples of labelled documents for fitting models on Spark's driver."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each label value's ids are first narrowed down in this many parts, so one task never gets them all.
PARTS = 64


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, values: list, per_value: int) -> pa.Table:
    """``text, label`` of up to ``per_value`` documents for each of the label values, picked by the hash of their ids.

    ``labels`` has ``doc_id, label``.  The ids of all values are picked first, in
    one pass, so only the sample's texts move.  The order is fixed, so a model fitted on it is too.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(values)).select(F.col("doc_id").alias("labelled_id"), "label").distinct()
    order = F.xxhash64("labelled_id")
    picked = labels
    for parts in (PARTS, 1):
        place = Window.partitionBy("label", F.pmod(order, F.lit(parts))).orderBy(order, "labelled_id")
        picked = picked.withColumn("place", F.row_number().over(place)).where(F.col("place") <= per_value).drop("place")
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
    return texts.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


def release_memory() -> None:
    """Gives memory that is no longer used back to the system, where the C library can.

    A fit frees many arrays of all sizes.  Allocators keep most of that for later,
    but Spark's driver only waits for queries after a fit and needs the room for them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim is not None:
        trim(0)
