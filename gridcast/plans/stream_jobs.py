"""The streaming jobs run over a folder of tables until all input is processed.

Each call starts a fresh run folder (sink tables and checkpoint) under the
shared checkpoint root, streams the stored feed through the job with an
``availableNow`` trigger and returns the resulting sink table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast import config as C
from gridcast.session import new_run_dir
from gridcast.sources.tables import table_path
from gridcast.streaming import feeds, history


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed appended to a readings table with exact re-deliveries dropped."""
    run = new_run_dir(spark, "stream-ingest")
    table = os.path.join(run, "readings")
    feeds.ingest_readings(spark, table_path(tables_dir, "readings"), table, os.path.join(run, "checkpoint"))
    return spark.read.parquet(table).select(*C.READING_COLUMNS)


def stream_merge_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with every gateway file upserted as it lands."""
    run = new_run_dir(spark, "stream-merge")
    table = os.path.join(run, "readings")
    feeds.merge_uploads_stream(
        spark, table_path(tables_dir, "upload_lines"), table_path(tables_dir, "readings"), table,
        os.path.join(run, "quarantine"), os.path.join(run, "checkpoint"),
    )
    return spark.read.parquet(table).select(*C.READING_COLUMNS)


def stream_last_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's latest known energy counter value, kept from the live feed."""
    run = new_run_dir(spark, "stream-last")
    table = os.path.join(run, "last_observed")
    feeds.track_last_observed(spark, table_path(tables_dir, "readings"), table, os.path.join(run, "checkpoint"))
    return spark.read.parquet(table).select(C.KEY, C.TS, "value")


def stream_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-meter reading counts maintained from the live feed."""
    run = new_run_dir(spark, "stream-coverage")
    table = os.path.join(run, "daily_coverage")
    feeds.track_daily_coverage(
        spark, table_path(tables_dir, "readings"), table, os.path.join(run, "pairs"), os.path.join(run, "checkpoint")
    )
    return spark.read.parquet(table).select(C.KEY, "day", "timestamps", "with_power")


def stream_readings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each reading with the time that it was valid, from the live feed and the gateway files.

    The run's folder also gets the compacted table of current readings and the quarantine of bad lines.
    """
    run = new_run_dir(spark, "stream-history")
    log = os.path.join(run, "history")
    history.record_readings(spark, table_path(tables_dir, "readings"), log, os.path.join(run, "checkpoint-readings"))
    history.record_uploads(
        spark, table_path(tables_dir, "upload_lines"), log, os.path.join(run, "quarantine"), os.path.join(run, "checkpoint-uploads")
    )
    history.compact(spark, log)
    return history.readings_history(spark, log)
