"""Keyed upserts into Parquet tables from ``foreachBatch``, safe to replay.

A micro-batch's changes replace, by key, the rows of the table partitions
they touch: the new content of those partitions is staged under the batch's
own folder and then swapped in with dynamic partition overwrite.  Replaying
a batch after a failure rewrites the same partitions with the same content,
so a restarted stream neither loses nor duplicates rows.  A staged copy that was
finished before the failure is used as it is, since the table may by then have
lost the partitions that it replaces.  Only touched
partitions are read and written, so a batch costs in proportion to the
days (or buckets) it changes, not to the table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import completed_steps, mark_completed


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The file source lists folders; a single file is named through a glob
    that matches exactly that file.
    """
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    staging_path: str,
) -> None:
    """Replace rows of ``table_path`` that share ``keys`` with ``changes``.

    ``changes`` must carry ``partition_col``; a key never moves between
    partitions.  The set of touched partition values is collected to the
    driver: it is bounded by the number of partitions, not by the data.
    """
    if "staged" not in completed_steps(spark, f"{staging_path}-state"):
        if not _stage(spark, table_path, changes, keys, partition_col, staging_path):
            return
        mark_completed(spark, f"{staging_path}-state", "staged")
    staged = spark.read.parquet(staging_path)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.mode("overwrite").partitionBy(partition_col).parquet(table_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def _stage(spark: SparkSession, table_path: str, changes: DataFrame, keys: Sequence[str], partition_col: str, staging_path: str) -> bool:
    """Writes the new content of the touched partitions; False if there are none."""
    touched = [r[0] for r in changes.select(partition_col).distinct().collect()]
    if not touched:
        return False
    existing = read_or_none(spark, table_path)
    if existing is not None:
        old = existing.where(F.col(partition_col).isin(touched))
        kept = old.join(changes.select(*keys).distinct(), list(keys), "left_anti")
        content = kept.unionByName(changes.select(*existing.columns))
    else:
        content = changes
    content.write.mode("overwrite").partitionBy(partition_col).parquet(staging_path)
    return True


def run_available(query_builder, checkpoint: str):
    """Starts a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
