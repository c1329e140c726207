"""Laws of jobs that have no reference SQL of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.plans import series_jobs

from table_folders import data_dir


def test_select_entities_by_block_list(spark):
    tables_dir = data_dir("odd")
    raw = series_jobs.scan_readings(spark, tables_dir)
    block = raw.select(F.expr("substr(entity_id, 15)")).where(F.col("entity_id").startswith(C.ENTITY_PREFIX)).first()[0]
    got = series_jobs.select_entities(spark, tables_dir, [block, block, "no such building"])
    want = raw.where(F.col(C.KEY) == C.ENTITY_PREFIX + block)
    assert got.count() == want.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_select_entities_default_is_buildings_with_scalers(spark):
    tables_dir = data_dir("odd")
    got = {r[0] for r in series_jobs.select_entities(spark, tables_dir).select(C.KEY).distinct().collect()}
    scaled = {r[0] for r in spark.read.parquet(f"{tables_dir}/scalers.parquet").select(C.KEY).distinct().collect()}
    have = {r[0] for r in spark.read.parquet(f"{tables_dir}/readings.parquet").select(C.KEY).distinct().collect()}
    assert got == {e for e in scaled & have if e.startswith(C.ENTITY_PREFIX)}


def test_unscale_undoes_scale(spark):
    tables_dir = data_dir("sf0.01")
    filled = series_jobs.interpolate_history(spark, tables_dir)
    back = series_jobs.unscale_history(spark, tables_dir)
    j = back.alias("b").join(filled.alias("f"), [C.KEY, C.TS])
    rows = j.select(*[F.col(f"b.{g}").alias(f"b_{g}") for g in C.GAUGES], *[F.col(f"f.{g}").alias(f"f_{g}") for g in C.GAUGES]).collect()
    assert rows
    for r in rows:
        for g in C.GAUGES:
            if r[f"b_{g}"] is not None:
                assert r[f"b_{g}"] == pytest.approx(r[f"f_{g}"], rel=1e-9, abs=1e-9)


def test_csv_readings_bind_by_name(spark, scratch):
    import os

    tables_dir = data_dir("sf0.001")
    want = series_jobs.scan_readings(spark, tables_dir)
    cols = ["received_at", "voltaje_promedio", "timestamp", "entity_id", "activeenergyimport_absoluto",
            "totalpowerfactor", "activepower"]
    path = os.path.join(scratch, "readings_csv")
    want.select(*cols).write.option("header", True).csv(path)
    from gridcast.sources.tables import scan_readings_csv

    got = scan_readings_csv(spark, path).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_filled_steps_are_scaled_without_a_join(spark, capsys):
    for job in (series_jobs.scale_history, series_jobs.unscale_history):
        job(spark, data_dir("sf0.001")).explain()
        above, pieces = capsys.readouterr().out.split("FlatMapCoGroupsInArrow", 1)
        assert "Join" not in above and "Exchange" not in above and "Join" in pieces
