"""Fitting jobs: the distributed network fit and its holdout quality."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.lstm import fit_network
from gridcast.operators import readings
from gridcast.operators.features import calendar_features
from gridcast.plans import training_jobs
from gridcast.plans.fleet import Fleet

from table_folders import data_dir
from test_fleet_run import fleet_rows, write_fleet


def test_distributed_fit_equals_single_process_fit(spark, scratch):
    tables_dir = data_dir("sf0.01")
    fleet = Fleet(spark, tables_dir)
    path = os.path.join(scratch, "scalers")
    training_jobs.fitted_scalers(fleet, with_calendar=True).write.parquet(path)
    scalers = spark.read.parquet(path)
    nets = {r["entity_id"]: r for r in training_jobs.fitted_networks(fleet, scalers, piece_steps=700).collect()}
    assert nets
    entity = sorted(nets)[0]
    rows = calendar_features(
        fleet.filled_split.where((F.col("segment") == "train") & (F.col(C.KEY) == entity))
    ).orderBy("idx").toPandas()
    sc = scalers.where(F.col(C.KEY) == entity).toPandas().set_index("variable")
    cols = [(rows[g] - sc.loc[g, "shift"]) / sc.loc[g, "span"] for g in C.GAUGES]
    cols += [(rows[v] - sc.loc[v, "shift"]) / sc.loc[v, "span"] for v in C.CALENDAR]
    single = fit_network(np.column_stack(cols), zlib.crc32(entity.encode("utf-8")))
    got = nets[entity]
    assert np.allclose(got["w_head"], single.w_head.ravel(), rtol=1e-9, atol=1e-9)
    assert np.allclose(got["b_head"], single.b_head, rtol=1e-9, atol=1e-9)
    assert np.array_equal(got["w_hidden"], single.w_hidden.ravel())


def test_fitted_networks_beat_repeating_the_last_day(spark, scratch):
    tables_dir = data_dir("sf0.1")
    models = training_jobs.publish_models(spark, tables_dir, os.path.join(scratch, "models"))
    fleet = Fleet(spark, tables_dir, models_dir=models)
    forecast = fleet.gauge_forecast(C.MODE_BACKTEST).select(C.KEY, "variable", "step", "scaled")
    head = fleet.horizon_head.join(fleet.ok(C.MODE_BACKTEST), C.KEY, "left_semi")
    actual = head.unpivot([C.KEY, "step"], list(C.GAUGES), "variable", "x")
    last_day = fleet.filled_split.where(
        (F.col("segment") == "train") & (F.col("idx") >= F.col("n_train") - C.HORIZON)
    ).select(C.KEY, (F.col("idx") - F.col("n_train") + C.HORIZON + 1).cast("int").alias("step"), *C.GAUGES)
    naive = last_day.unpivot([C.KEY, "step"], list(C.GAUGES), "variable", "y")
    t = fleet.targets.select(
        C.KEY, F.explode(F.array(*[F.struct(F.lit(g).alias("variable"), F.col(f"shift_{g}").alias("shift"),
                                            F.col(f"span_{g}").alias("span")) for g in C.GAUGES])).alias("p")
    ).select(C.KEY, "p.*")
    j = forecast.join(actual, [C.KEY, "variable", "step"]).join(naive, [C.KEY, "variable", "step"]).join(t, [C.KEY, "variable"])
    j = j.withColumn("xs", (F.col("x") - F.col("shift")) / F.col("span")).withColumn("ys", (F.col("y") - F.col("shift")) / F.col("span"))
    per_meter = j.groupBy(C.KEY).agg(
        F.avg((F.col("scaled") - F.col("xs")) ** 2).alias("net"), F.avg((F.col("ys") - F.col("xs")) ** 2).alias("naive")
    ).collect()
    scored = [r for r in per_meter if r["net"] is not None and r["naive"] is not None]
    assert len(scored) >= 5
    wins = sum(r["net"] < r["naive"] for r in scored)
    assert wins >= 0.7 * len(scored), [(r[C.KEY], r["net"], r["naive"]) for r in scored]


def test_refit_and_backtest_share_one_clock_profile(spark, scratch, monkeypatch):
    write_fleet(scratch, fleet_rows())
    profiled = []
    clock_profile = readings.clock_profile
    monkeypatch.setattr(readings, "clock_profile", lambda *args: profiled.append(1) or clock_profile(*args))
    scores = {r[C.KEY]: r for r in training_jobs.refit_and_backtest(spark, scratch).collect()}
    assert len(profiled) == 1
    ok = [r for r in scores.values() if r["status"] == C.STATUS_OK]
    assert ok and all(r["wape_activepower"] is not None for r in ok)
