"""Readers for the readings feed and the stored model tables.

Every reader binds columns by name and selects only what it needs, so Spark
prunes the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config as C
from gridcast.functions.columns import nan_to_null

SCALER_COLUMNS = ("entity_id", "kind", "variable", "shift", "span")
DRIFT_COLUMNS = ("entity_id", "anchor", "slope")
NETWORK_COLUMNS = (
    "entity_id", "input_len", "output_len", "hidden", "n_inputs",
    "w_input", "w_hidden", "bias", "w_head", "b_head",
)
NOTE_COLUMNS = ("block", "note")
UPLOAD_COLUMNS = ("line_id", "file_name", "file_time", "line_no", "line")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings feed with NaN measures read as NULL, one row per stored row."""
    raw = spark.read.parquet(path)
    return clean_readings(raw)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Select the reading columns by name and turn NaN measures into NULL."""
    return raw.select(
        F.col(C.KEY).cast("string").alias(C.KEY),
        F.col(C.TS).cast("timestamp_ntz").alias(C.TS),
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in C.MEASURES],
        F.col(C.RECEIVED).cast("timestamp_ntz").alias(C.RECEIVED),
    )


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """CSV files grouped by their header line."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    # Lines of one block are numbered in order, so a file's first line has the smallest number in its first block.
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():  # one short row for each file
        found.setdefault(row["header"].strip("\r\ufeff"), []).append(row["file"])
    return found


def scan_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings from headered CSV files, each bound by the names in its own header.

    Files may order their columns differently and have others besides; those
    are ignored.  Ids may be quoted, with doubled quotes inside.  An empty or NaN
    measure is NULL, and so is one that isn't a number.  ``received_at`` is
    optional and NULL where a file lacks it.
    """
    out = None
    for header, files in _files_by_header(spark, path).items():
        names = next(csv.reader([header]))
        fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        raw = spark.read.csv(files, schema=fields, header=True, escape='"', enforceSchema=True)
        at = {name.strip(): F.col(f"_{i}") for i, name in enumerate(names)}
        missing = {C.KEY, C.TS, *C.MEASURES} - at.keys()
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {sorted(missing)}")
        part = raw.select(
            at[C.KEY].alias(C.KEY),
            F.to_timestamp_ntz(at[C.TS]).alias(C.TS),
            *[nan_to_null(at[m].try_cast("double")).alias(m) for m in C.MEASURES],
            F.to_timestamp_ntz(at.get(C.RECEIVED, F.lit(None))).alias(C.RECEIVED),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError(f"no CSV files in {path}")
    return out


def read_scalers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scalers with one row per meter, kind and variable.

    Rows equal in those three columns are copies; the smallest (shift, span)
    pair is kept so the choice never depends on row order.
    """
    raw = read_table(spark, tables_dir, "scalers").select(*SCALER_COLUMNS)
    return (
        raw.groupBy("entity_id", "kind", "variable")
        .agg(F.min(F.struct("shift", "span")).alias("p"))
        .select("entity_id", "kind", "variable", F.col("p.shift").alias("shift"), F.col("p.span").alias("span"))
    )


def read_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drift").select(*DRIFT_COLUMNS)


def read_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "networks").select(*NETWORK_COLUMNS)


def read_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notes").select(*NOTE_COLUMNS)


def read_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines").select(*UPLOAD_COLUMNS)
