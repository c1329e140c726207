"""The history of every reading, kept as an appended log of changes.

Two streams write to one folder: the live feed (:func:`record_readings`) and
the gateway upload files (:func:`record_uploads`).  A micro-batch only appends
its own rows, in its own folder, so it costs in proportion to them and a replay
replaces what it wrote.

* :func:`readings_history` reads the log as versions with the time that each
  was valid; :func:`known_at` gives the readings as they were known at a moment.
* :func:`compact` folds new changes into a table with one current row for each
  meter and timestamp, which :func:`current_readings` reads.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config as C
from gridcast.functions.columns import nan_to_null
from gridcast.session import completed_steps, mark_completed
from gridcast.sources import uploads
from gridcast.streaming.feeds import feed_stream, parse_upload_batch, upload_stream
from gridcast.streaming.tables import read_or_none, run_available, upsert_partitions

ARRIVED = "valid_from"
# What decides between changes of one reading, most important first.  Feed rows have no file, which sorts below any.
PRECEDENCE = (ARRIVED, "file_name", "line_no", *C.MEASURES)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField(C.TS, T.TimestampNTZType()),
        T.StructField(ARRIVED, T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in C.MEASURES],
        T.StructField("source", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _append(changes: DataFrame, history: str, source: str, batch_id: int) -> None:
    path = os.path.join(history, "changes", f"source={source}", f"batch={batch_id}")
    changes.select(C.KEY, C.TS, *PRECEDENCE).write.mode("overwrite").parquet(path)


def record_readings(spark: SparkSession, source: str, history: str, checkpoint: str, max_files: int | None = None) -> None:
    """Appends the rows of the feed as changes that arrived at their ``received_at``; NaN becomes NULL."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            C.KEY, C.TS, F.col(C.RECEIVED).alias(ARRIVED), F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"), *[nan_to_null(m).alias(m) for m in C.MEASURES],
        )
        _append(changes, history, "readings", batch_id)

    run_available(feed_stream(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)


def record_uploads(spark: SparkSession, lines_source: str, history: str, quarantine: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Appends the good lines of gateway files as changes that arrived at their ``file_time``; bad lines go to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good = uploads.parsed_readings(parse_upload_batch(batch, batch_id, quarantine, checkpoint))
        _append(good.withColumnRenamed("file_time", ARRIVED), history, "uploads", batch_id)

    run_available(upload_stream(spark, lines_source, max_files).writeStream.foreachBatch(write), checkpoint)


def _changes(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(os.path.join(history, "changes"))


def readings_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions of each reading, from ``valid_from`` until before ``valid_to`` (NULL for the current one).

    Of changes that arrived at one instant the last by ``PRECEDENCE`` counts.
    One that repeats the measures before it makes no version, so re-deliveries
    leave no trace.  The order of the log doesn't matter: a change that is
    recorded late takes its place by its time of arrival.
    """
    reading = Window.partitionBy(C.KEY, C.TS)
    by_precedence = reading.orderBy(*[F.col(c).desc_nulls_last() for c in PRECEDENCE])
    latest_first = reading.orderBy(F.col(ARRIVED).desc_nulls_last())
    measures = F.struct(*C.MEASURES)
    counting = _changes(spark, history).withColumn("next", F.lag(ARRIVED).over(by_precedence)).where(f"next is null or next != {ARRIVED}")
    versions = counting.withColumn("before", F.lead(measures).over(latest_first)).where(~F.col("before").eqNullSafe(measures))
    return versions.select(C.KEY, C.TS, *C.MEASURES, ARRIVED, F.lag(ARRIVED).over(latest_first).alias("valid_to"))


def known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The readings as they were known at ``moment``: at most one for each meter and timestamp."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col(ARRIVED) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def compact(spark: SparkSession, history: str) -> None:
    """Folds the changes recorded since the last compaction into the table of current readings.

    What a compaction covers is written down before it starts, so one that was
    stopped is finished first, with the same changes.  The newest batch of each stream is
    folded in again by the next compaction, since a restarted stream may have
    replayed it; that changes nothing, as the greatest change of a reading wins
    however often it is seen.  Only the days of these changes are rewritten.
    """
    state, plans = os.path.join(history, "compaction"), os.path.join(history, "compaction", "plans")
    finished = max((int(step) for step in completed_steps(spark, state)), default=-1)
    planned = read_or_none(spark, plans)
    bounds = {} if planned is None else {(r["number"], r["source"]): r["batch"] for r in planned.where(f"number >= {finished}").collect()}
    number = finished + 1
    since = {source: bounds.get((finished, source), 0) for source in ("readings", "uploads")}
    recorded = _changes(spark, history).where(" or ".join(f"source = '{source}' and batch >= {batch}" for source, batch in since.items()))
    if not any(n == number for n, _ in bounds):
        newest = {r["source"]: r["batch"] for r in recorded.groupBy("source").agg(F.max("batch").alias("batch")).collect()}
        bounds |= {(number, source): newest.get(source, batch) for source, batch in since.items()}
        rows = [(source, bounds[number, source]) for source in since]
        spark.createDataFrame(rows, "source string, batch long").coalesce(1).write.mode("overwrite").parquet(os.path.join(plans, f"number={number}"))
    changes = recorded.where(" or ".join(f"source = '{source}' and batch <= {bounds[number, source]}" for source in since))
    changes = changes.select(C.KEY, C.TS, *PRECEDENCE, F.to_date(C.TS).alias("day"))
    table = os.path.join(history, "current")
    current = read_or_none(spark, table)
    if current is not None:
        days = [r["day"] for r in changes.select("day").distinct().collect()]
        touched = current.where(F.col("day").isin(days)).join(changes.select(C.KEY, C.TS), [C.KEY, C.TS], "left_semi")
        changes = changes.unionByName(touched)
    latest = changes.groupBy(C.KEY, C.TS, "day").agg(F.max(F.struct(*PRECEDENCE)).alias("latest")).select(C.KEY, C.TS, "latest.*", "day")
    upsert_partitions(spark, table, latest, (C.KEY, C.TS), "day", os.path.join(state, "staging", str(number)))
    mark_completed(spark, state, str(number))


def current_readings(spark: SparkSession, history: str) -> DataFrame:
    """One row for each meter and timestamp: the reading as last compacted, with the arrival of its latest delivery."""
    return spark.read.parquet(os.path.join(history, "current")).select(C.KEY, C.TS, *C.MEASURES, F.col(ARRIVED).alias(C.RECEIVED))
