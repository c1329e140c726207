"""Streaming jobs over the live readings feed and the gateway upload files.

Each job reads its source with the file stream source, processes every
micro-batch in ``foreachBatch`` and keeps its results (and any state that
must outlive late data of any age) in Parquet tables, with the stream's
progress in a checkpoint folder.  Restarting a job with the same folders
continues where it stopped; a replayed batch changes nothing twice.

* :func:`ingest_readings` appends distinct feed rows to a readings table,
  dropping exact re-deliveries across batches.
* :func:`merge_uploads_stream` parses upload files as they land and upserts
  them into a readings table, appending bad lines to a quarantine table.
* :func:`track_last_observed` keeps each meter's latest counter value.
* :func:`track_daily_coverage` keeps per meter and day reading counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config as C
from gridcast.functions.columns import nan_to_null
from gridcast.session import completed_steps, mark_completed
from gridcast.sources import uploads
from gridcast.streaming.tables import read_or_none, run_available, stream_path, upsert_partitions

READINGS_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField(C.TS, T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in C.MEASURES],
        T.StructField(C.RECEIVED, T.TimestampNTZType()),
    ]
)
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
# Buckets of the per-meter state tables; each holds a slice of the meters.
STATE_BUCKETS = 64


def feed_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """The rows of the live feed as they land."""
    r = spark.readStream.schema(READINGS_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(source))


def upload_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """The lines of gateway files as they land."""
    r = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(source))


def parse_upload_batch(batch: DataFrame, batch_id: int, quarantine: str, checkpoint: str) -> DataFrame:
    """Parses the lines of a micro-batch whose headers are known and appends the bad ones to ``quarantine``.

    Quarantine rows are written to one folder per batch, so a replayed batch
    replaces its own rows.  The part of a file that lands before its header
    waits for it; meanwhile its lines are in the quarantine folder ``batch=-1``.
    """
    spark = batch.sparkSession
    # A file may come in several parts.  Later parts find its header here; parts before it wait for it.
    headers, waiting = (os.path.join(checkpoint, "_staging", name) for name in ("headers", "waiting"))
    new_headers = batch.where(F.col("line_no") == 1)
    new_headers.write.mode("overwrite").parquet(os.path.join(headers, f"batch={batch_id}"))
    known = spark.read.parquet(headers).where(F.col("batch") <= batch_id).select(*batch.columns)
    batch.join(known.select("file_name"), "file_name", "left_anti").select(*batch.columns).write.mode("overwrite").parquet(
        os.path.join(waiting, f"batch={batch_id}")
    )
    held = spark.read.parquet(waiting).where(F.col("batch") <= batch_id).select(*batch.columns)
    ready = batch.where(F.col("line_no") > 1).unionByName(held.join(new_headers.select("file_name"), "file_name", "left_semi").select(*batch.columns))
    ready = ready.join(known.select("file_name"), "file_name", "left_semi").select(*batch.columns)
    files = ready.select("file_name").distinct()
    parsed = uploads.parse_lines(ready.unionByName(known.join(files, "file_name", "left_semi").select(*batch.columns)))
    # Lines that still wait are listed as bad until their header comes.
    still = uploads.parse_lines(held.join(known.select("file_name"), "file_name", "left_anti").select(*batch.columns))
    uploads.quarantined_lines(still).write.mode("overwrite").parquet(os.path.join(quarantine, "batch=-1"))
    staged = os.path.join(checkpoint, "_staging", f"batch={batch_id}")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    # Each batch owns one partition folder; a replay overwrites it.
    uploads.quarantined_lines(parsed).write.mode("overwrite").parquet(
        os.path.join(quarantine, f"batch={batch_id}")
    )
    return parsed


def ingest_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Appends the distinct rows of the feed to ``table`` (partitioned by day).

    Rows equal in all seven columns (NULL equal to NULL, NaN to NaN) are kept
    once, across batches and restarts.  Only the day partitions a batch
    touches are read to find rows already stored.
    """
    cols = list(C.READING_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*cols).dropDuplicates(cols).withColumn("day", F.to_date(C.TS))
        existing = read_or_none(spark, table)
        if existing is not None:
            days = [r[0] for r in b.select("day").distinct().collect()]
            old = existing.where(F.col("day").isin(days))
            cond = [b[c].eqNullSafe(old[c]) for c in cols] + [b["day"] == old["day"]]
            b = b.join(old, cond, "left_anti")
        b.write.mode("append").partitionBy("day").parquet(table)

    run_available(feed_stream(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)


def merge_uploads_stream(spark: SparkSession, lines_source: str, readings_source: str, table: str,
                         quarantine: str, checkpoint: str, max_files: int | None = None) -> None:
    """Upserts gateway files into ``table`` as they land; bad lines go to ``quarantine``.

    The table starts as a copy of the stored readings (partitioned by day).
    Each row remembers which upload it came from, so a key updated by
    several files keeps the latest file_time, then file_name, then line_no,
    whatever the batch boundaries.
    """
    order_cols = ("_file_time", "_file_name", "_line_no")
    started = os.path.join(checkpoint, "_staging", "base")
    if "copied" not in completed_steps(spark, started):
        base = spark.read.parquet(readings_source).select(*C.READING_COLUMNS)
        base = base.select(
            "*",
            *[F.lit(None).cast(t).alias(c) for c, t in zip(order_cols, ("timestamp_ntz", "string", "int"))],
            F.to_date(C.TS).alias("day"),
        )
        base.write.mode("overwrite").partitionBy("day").parquet(table)
        mark_completed(spark, started, "copied")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_upload_batch(batch, batch_id, quarantine, checkpoint)
        good = uploads.parsed_readings(parsed)
        order = F.struct("file_time", "file_name", "line_no")
        vals = F.struct(*[F.col(m) for m in C.MEASURES], "file_time", "file_name", "line_no")
        win = good.groupBy(C.KEY, C.TS).agg(F.max_by(vals, order).alias("w")).select(
            C.KEY, C.TS,
            *[F.col(f"w.{m}").alias(m) for m in C.MEASURES],
            F.col("w.file_time").alias(C.RECEIVED),
            F.col("w.file_time").alias("_file_time"),
            F.col("w.file_name").alias("_file_name"),
            F.col("w.line_no").alias("_line_no"),
            F.to_date(C.TS).alias("day"),
        )
        existing = spark.read.parquet(table)
        days = [r[0] for r in win.select("day").distinct().collect()]
        # An earlier upload of the same key wins if it sorts later.
        prior = existing.where(F.col("day").isin(days) & F.col("_file_time").isNotNull()).join(
            win.select(C.KEY, C.TS), [C.KEY, C.TS], "left_semi"
        )
        both = win.unionByName(prior.select(*win.columns))
        best = both.groupBy(C.KEY, C.TS, "day").agg(
            F.max_by(F.struct(*[c for c in win.columns if c not in (C.KEY, C.TS, "day")]),
                     F.struct(*order_cols)).alias("b")
        ).select(C.KEY, C.TS, "day", "b.*")
        upsert_partitions(spark, table, best.select(*win.columns), (C.KEY, C.TS), "day",
                          os.path.join(checkpoint, "_staging", f"upsert={batch_id}"))

    run_available(upload_stream(spark, lines_source, max_files).writeStream.foreachBatch(write), checkpoint)


def track_last_observed(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Keeps one row per meter: the greatest timestamp with a counter value.

    Ties at that time keep the greatest value.  State lives in ``table``,
    bucketed by meter; a batch rewrites only the buckets of meters it saw.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        v = nan_to_null(C.COUNTER)
        b = batch.select(C.KEY, C.TS, v.alias("value")).where(F.col("value").isNotNull())
        best = b.groupBy(C.KEY).agg(F.max(F.struct(C.TS, "value")).alias("m")).select(C.KEY, "m.*")
        best = best.withColumn("bucket", F.pmod(F.xxhash64(C.KEY), F.lit(STATE_BUCKETS)).cast("int"))
        existing = read_or_none(spark, table)
        if existing is not None:
            buckets = [r[0] for r in best.select("bucket").distinct().collect()]
            prior = existing.where(F.col("bucket").isin(buckets)).join(best.select(C.KEY), C.KEY, "left_semi")
            best = best.unionByName(prior.select(*best.columns)).groupBy(C.KEY, "bucket").agg(
                F.max(F.struct(C.TS, "value")).alias("m")
            ).select(C.KEY, "m.*", "bucket")
        upsert_partitions(spark, table, best, (C.KEY,), "bucket",
                          os.path.join(checkpoint, "_staging", f"batch={batch_id}"))

    run_available(feed_stream(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)


def track_daily_coverage(spark: SparkSession, source: str, table: str, state: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Keeps per meter and day the distinct timestamps and those with active power.

    The distinct (meter, timestamp) pairs seen so far are kept in ``state``
    (partitioned by day) so re-delivered rows never count twice and rows of
    any age update their own day.  Each batch recounts only the meter-days
    it touched and upserts them into ``table``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        p = nan_to_null("activepower").isNotNull().cast("int")
        b = batch.groupBy(C.KEY, C.TS).agg(F.max(p).alias("p")).withColumn("day", F.to_date(C.TS))
        existing = read_or_none(spark, state)
        if existing is not None:
            days = [r[0] for r in b.select("day").distinct().collect()]
            prior = existing.where(F.col("day").isin(days)).join(b.select(C.KEY, C.TS), [C.KEY, C.TS], "left_semi")
            b = b.unionByName(prior.select(*b.columns)).groupBy(C.KEY, C.TS, "day").agg(F.max("p").alias("p"))
        # Materialize before the state is rewritten: the plan above reads it.
        pairs_path = os.path.join(checkpoint, "_staging", f"pairs={batch_id}")
        b.write.mode("overwrite").parquet(pairs_path)
        b = spark.read.parquet(pairs_path)
        upsert_partitions(spark, state, b, (C.KEY, C.TS), "day", os.path.join(checkpoint, "_staging", f"state={batch_id}"))
        touched = b.select(C.KEY, "day").distinct()
        days = [r[0] for r in touched.select("day").distinct().collect()]
        counts = (
            spark.read.parquet(state).where(F.col("day").isin(days)).join(touched, [C.KEY, "day"], "left_semi")
            .groupBy(C.KEY, "day").agg(
                F.count(F.lit(1)).cast("bigint").alias("timestamps"), F.sum("p").cast("bigint").alias("with_power")
            )
        )
        upsert_partitions(spark, table, counts, (C.KEY, "day"), "day",
                          os.path.join(checkpoint, "_staging", f"coverage={batch_id}"))

    run_available(feed_stream(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)
