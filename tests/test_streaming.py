"""Streaming jobs survive restarts and replayed batches.

The stored feed is split into files that land in two waves; the first wave
is processed, the last committed batch is made to replay (its commit marker
is removed, as after a crash between the write and the commit), the second
wave lands, and the job is restarted.  The sinks must equal the batch
answers over the whole feed.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from gridcast.plans import coverage_jobs
from gridcast.sources import tables
from gridcast.streaming import feeds
from gridcast.streaming.tables import upsert_partitions
from gridcast.testing.compare import diff_tables, rows_of

from table_folders import data_dir


def land(src: str, folder: str, parts: range, n_parts: int = 4) -> None:
    table = pq.read_table(src)
    size = -(-table.num_rows // n_parts)
    os.makedirs(folder, exist_ok=True)
    for p in parts:
        pq.write_table(table.slice(p * size, size), os.path.join(folder, f"part-{p:03d}.parquet"))


def replay_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def same(spark_df, expected_df) -> list[str]:
    cols = expected_df.columns
    return diff_tables(rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols),
                       rows_of([r.asDict() for r in expected_df.collect()], cols))


@pytest.fixture()
def feed(scratch):
    src = os.path.join(data_dir("sf0.001"), "readings.parquet")
    landing = os.path.join(scratch, "landing")
    return src, landing


def test_ingest_drops_redeliveries_across_restarts(spark, scratch, feed):
    src, landing = feed
    table, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    land(src, landing, range(0, 2))
    feeds.ingest_readings(spark, landing, table, cp, max_files=1)
    replay_last_batch(cp)
    land(src, landing, range(2, 4))
    # The first file is delivered again under a new name.
    pq.write_table(pq.read_table(os.path.join(landing, "part-000.parquet")), os.path.join(landing, "part-100.parquet"))
    feeds.ingest_readings(spark, landing, table, cp, max_files=1)
    expected = spark.read.parquet(src).distinct()
    assert not same(spark.read.parquet(table), expected)


def test_last_observed_and_daily_coverage_across_restarts(spark, scratch, feed):
    src, landing = feed
    last_t, last_cp = os.path.join(scratch, "last"), os.path.join(scratch, "cp-last")
    cov_t, cov_s, cov_cp = os.path.join(scratch, "cov"), os.path.join(scratch, "pairs"), os.path.join(scratch, "cp-cov")
    land(src, landing, range(0, 2))
    feeds.track_last_observed(spark, landing, last_t, last_cp, max_files=1)
    feeds.track_daily_coverage(spark, landing, cov_t, cov_s, cov_cp, max_files=1)
    replay_last_batch(last_cp)
    replay_last_batch(cov_cp)
    land(src, landing, range(2, 4))
    feeds.track_last_observed(spark, landing, last_t, last_cp, max_files=1)
    feeds.track_daily_coverage(spark, landing, cov_t, cov_s, cov_cp, max_files=1)

    raw = spark.read.parquet(src)
    raw.createOrReplaceTempView("feed_all")
    expected_last = spark.sql(
        """SELECT entity_id, max_by(struct(timestamp, value), struct(timestamp, value)).timestamp AS timestamp,
                  max_by(struct(timestamp, value), struct(timestamp, value)).value AS value
           FROM (SELECT entity_id, timestamp, activeenergyimport_absoluto AS value FROM feed_all
                 WHERE activeenergyimport_absoluto IS NOT NULL AND NOT isnan(activeenergyimport_absoluto))
           GROUP BY entity_id"""
    )
    assert not same(spark.read.parquet(last_t), expected_last)
    expected_cov = coverage_jobs.daily_coverage_of(tables.clean_readings(raw))
    assert not same(spark.read.parquet(cov_t), expected_cov)


def test_an_upsert_stopped_in_the_middle_of_the_swap_loses_nothing(spark, scratch):
    table, staging = os.path.join(scratch, "table"), os.path.join(scratch, "staging")
    rows = lambda *r: spark.createDataFrame(list(r), "key int, value string, part int")
    upsert_partitions(spark, table, rows((1, "a", 0), (2, "b", 0)), ["key"], "part", os.path.join(staging, "0"))
    change = rows((1, "c", 0))
    upsert_partitions(spark, table, change, ["key"], "part", os.path.join(staging, "1"))
    shutil.rmtree(os.path.join(table, "part=0"))  # as when the old partition is gone and the new one not there yet
    rows((9, "z", 9)).write.mode("append").partitionBy("part").parquet(table)
    upsert_partitions(spark, table, change, ["key"], "part", os.path.join(staging, "1"))
    assert {(r["key"], r["value"]) for r in spark.read.parquet(table).collect()} == {(1, "c"), (2, "b"), (9, "z")}
