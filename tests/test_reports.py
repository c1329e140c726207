"""Approximate and roll-up reports against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.plans import coverage_jobs, fleet_reports
from gridcast.plans.fleet import Fleet

from table_folders import data_dir


def test_approx_daily_active_meters_bounds(spark):
    tables_dir = data_dir("sf0.01")
    got = {r["day"]: (r["meters"], r["rows"]) for r in coverage_jobs.approx_daily_active_meters(spark, tables_dir).collect()}
    raw = Fleet(spark, tables_dir).raw
    exact = {r["day"]: (r["m"], r["n"]) for r in raw.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.countDistinct(C.KEY).alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for day, (m, n) in exact.items():
        gm, gn = got[day]
        assert gn == n
        assert gm == m if m < 100 else abs(gm - m) <= 0.05 * m


def test_sketch_is_exact_for_small_days_and_close_for_large(spark):
    ids = spark.range(0, 20000).select(
        (F.col("id") % 3).alias("g"), F.concat(F.lit("SmartMeter_SM_"), F.col("id").cast("string")).alias("e")
    ).where((F.col("g") != 0) | (F.col("id") < 90))
    got = ids.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("e", coverage_jobs.SKETCH_LG_K)).alias("est"),
                               F.countDistinct("e").alias("exact")).collect()
    for r in got:
        if r["exact"] < 100:
            assert r["est"] == r["exact"]
        else:
            assert abs(r["est"] - r["exact"]) <= 0.05 * r["exact"]


def test_error_quantiles_rank_bounds(spark):
    rng_rows = [("m%03d" % i, v, float((i * 37) % 101)) for i in range(300) for v in ("activepower", "voltaje_promedio")]
    rng_rows += [("x", "activepower", None)]
    per_meter = spark.createDataFrame(rng_rows, "entity_id string, variable string, mape double")
    got = fleet_reports.error_quantiles(per_meter).collect()
    values = {v: sorted(r[2] for r in rng_rows if r[1] == v and r[2] is not None) for v in ("activepower", "voltaje_promedio")}
    assert len(got) == 10
    for r in got:
        vals = values[r["variable"]]
        n = len(vals)
        ranks = [i + 1 for i, x in enumerate(vals) if x == r["value"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)


def test_confidence_summary_counts(spark):
    sc = spark.createDataFrame(
        [("a", "ok", "Alta", 10.0, 1.0), ("b", "ok", "Alta", 20.0, None), ("c", "ok", "Sin dato", None, 2.0),
         ("d", "no_model", None, None, None)],
        f"entity_id string, status string, confidence string, wape_activepower double, mape_{C.COUNTER} double",
    )
    got = {(r["status"], r["confidence"]): r for r in fleet_reports.confidence_summary(sc).collect()}
    assert got[("ok", "Alta")]["meters"] == 2 and math.isclose(got[("ok", "Alta")]["mean_wape"], 15.0)
    assert got[("ok", "Alta")]["mean_mape_energy"] == 1.0
    assert got[("ok", "Sin dato")]["mean_wape"] is None
    assert got[("no_model", None)]["meters"] == 1
