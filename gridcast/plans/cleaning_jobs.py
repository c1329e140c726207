"""Jobs that clean the raw feed and report on the clean readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.operators import cleaning
from gridcast.plans.fleet_run import read_series, run_fleet
from gridcast.plans.upload_jobs import ingest_uploads, merge_uploads_into
from gridcast.session import completed_steps, mark_completed, new_run_dir
from gridcast.sources import tables

CLEAN_COLUMNS = (C.KEY, C.TS, *C.MEASURES)


def write_clean_readings(spark: SparkSession, readings_path: str, out_dir: str, start: str = C.PERIOD_START, end: str = C.PERIOD_END) -> str:
    """Writes the feed's clean ten-minute readings to ``out_dir/readings`` and returns that path.

    Rows outside the period go to ``out_dir/set_aside`` as they are.  The clean
    table has ``received_at`` (the slot's own time), so forecasts can read it like the feed.
    A finished table isn't written again.
    """
    raw = spark.read.parquet(readings_path).select(*C.READING_COLUMNS)
    path = os.path.join(out_dir, "readings")
    done = completed_steps(spark, out_dir)
    if "set_aside" not in done:
        raw.where(~cleaning.in_period(start, end)).write.mode("overwrite").parquet(os.path.join(out_dir, "set_aside"))
        mark_completed(spark, out_dir, "set_aside")
    if "readings" not in done:
        slots = cleaning.clean_slots(tables.clean_readings(raw.where(cleaning.in_period(start, end))))
        slots.withColumn(C.RECEIVED, F.col(C.TS)).write.mode("overwrite").parquet(path)
        mark_completed(spark, out_dir, "readings")
    return path


def preprocess_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as one clean reading per meter and ten minutes, so that corrections and shifted clocks don't stop a forecast."""
    path = write_clean_readings(spark, tables.table_path(tables_dir, "readings"), new_run_dir(spark, "clean"))
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy each building used per calendar day, across gaps and counter restarts."""
    feed = tables.scan_readings(spark, tables.table_path(tables_dir, "readings")).where(cleaning.in_period())
    return cleaning.daily_energy(cleaning.clean_slots(feed))


def atypical_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every building's load was from usual on each day."""
    feed = tables.scan_readings(spark, tables.table_path(tables_dir, "readings")).where(cleaning.in_period())
    return cleaning.atypical_days(cleaning.clean_slots(feed))


def run_night(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Merges the gateways' files into the readings, cleans them and forecasts the next day; returns the forecast's folder.

    ``out_dir`` gets the merged readings and unparsable lines (``merged``), the
    clean readings (``clean``) and the forecast (``forecast``).  After a stop,
    run it again with the same folder.
    """
    merged, clean = os.path.join(out_dir, "merged"), os.path.join(out_dir, "clean")
    if "merge" not in completed_steps(spark, merged):
        parsed, _ = ingest_uploads(spark, tables.read_upload_lines(spark, tables_dir), merged)
        merge_uploads_into(spark, tables.read_table(spark, tables_dir, "readings"), spark.read.parquet(parsed), merged)
    readings = write_clean_readings(spark, os.path.join(merged, "readings"), clean)
    return run_fleet(spark, tables_dir, C.MODE_FUTURE, os.path.join(out_dir, "forecast"), readings_path=readings)


def nightly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every building's next day, forecast on the feed with the gateways' files merged in and cleaned."""
    run_dir = run_night(spark, tables_dir, new_run_dir(spark, "night"))
    return read_series(spark, run_dir).where(F.col("role") == "forecast").select(C.KEY, "variable", C.TS, "value")
