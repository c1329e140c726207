"""Small hand-built cases for the operators, including the edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import confidence_label
from gridcast.operators import features, fill, grid, metrics, readings
from gridcast.operators.forecast import drift_forecast
from gridcast.sources.tables import clean_readings

T0 = dt.datetime(2026, 2, 10, 0, 0)
SCHEMA = (
    "entity_id string, timestamp timestamp_ntz, activepower double, totalpowerfactor double, "
    "voltaje_promedio double, activeenergyimport_absoluto double, received_at timestamp_ntz"
)


def minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def readings_df(spark, rows):
    full = [(e, ts, a, None, None, c, ts) for e, ts, a, c in rows]
    return spark.createDataFrame(full, SCHEMA)


def build_grid(spark, rows, chunk_steps=4096):
    d = readings.distinct_readings(clean_readings(readings_df(spark, rows)))
    prof = readings.clock_profile(d)
    return grid.regular_grid(d, prof, chunk_steps=chunk_steps), prof


# -- metrics and label ------------------------------------------------------
METRIC_CASES = [
    # actual, predicted, mape, wape, label
    ([100, 200], [110, 180], 10, 10, "Alta"),
    ([0, 100], [10, 110], 10, 20, "Alta"),
    ([0, 0], [1, 1], None, None, "Sin dato"),
    ([None, 100], [5, 110], 10, None, "Sin dato"),
    ([100, 100], [None, 110], None, None, "Sin dato"),
    ([0, 100], [None, 110], 10, None, "Sin dato"),
    ([-100, 50], [-80, 75], 35, 30, "Media"),
    ([1e-9, 100], [1e-9, 150], 50, 49.9999999995, "Limitada"),
    ([1, 99], [2, 99], 50, 1, "Alta"),
    ([100], [125], 25, 25, "Alta"),
    ([100], [145], 45, 45, "Media"),
]


@pytest.mark.parametrize("actual,predicted,mape,wape,label", METRIC_CASES)
def test_mape_wape_label(spark, actual, predicted, mape, wape, label):
    rows = [("m", "activepower", i + 1, None if a is None else float(a), None if p is None else float(p))
            for i, (a, p) in enumerate(zip(actual, predicted))]
    pairs = spark.createDataFrame(rows, "entity_id string, variable string, step int, actual double, predicted double")
    m = metrics.mape(pairs).first()
    w = metrics.with_confidence(metrics.wape(pairs)).first()
    if mape is None:
        assert m["mape"] is None
    else:
        assert m["mape"] == pytest.approx(mape, rel=1e-9)
    if wape is None:
        assert w["wape_activepower"] is None
    else:
        assert w["wape_activepower"] == pytest.approx(wape, rel=1e-9)
    assert w["confidence"] == label


def test_nan_is_missing_for_the_label(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (25.0,), (45.0,), (45.0000001,)], "w double")
    got = [r[0] for r in df.select(confidence_label("w")).collect()]
    assert got == ["Sin dato", "Sin dato", "Alta", "Media", "Limitada"]


# -- split sizes ------------------------------------------------------------
@pytest.mark.parametrize("n,train,test", [(6, 6, 0), (7, 6, 1), (959, 816, 143), (960, 816, 144), (1185, 1008, 177), (15984, 13587, 2397)])
def test_split_sizes(spark, n, train, test):
    df = spark.range(n).select(F.lit("m").alias("entity_id"), F.col("id").alias("idx"), F.lit(n).cast("bigint").alias("n"))
    s = grid.holdout_split(df)
    counts = {r["segment"]: r["count"] for r in s.groupBy("segment").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    if test:
        assert s.where("segment = 'test'").agg(F.min("step"), F.max("step")).first() == (1, test)


# -- grid -------------------------------------------------------------------
def test_grid_inserts_missing_steps_in_time_order(spark):
    g, _ = build_grid(spark, [("m", minutes(30), 4.0, None), ("m", minutes(0), 1.0, None)])
    rows = g.orderBy("idx").select("timestamp", "activepower", "idx", "observed").collect()
    assert [r["timestamp"] for r in rows] == [minutes(0), minutes(10), minutes(20), minutes(30)]
    assert [r["activepower"] for r in rows] == [1.0, None, None, 4.0]
    assert [r["observed"] for r in rows] == [True, False, False, True]


def test_grid_keeps_the_meters_own_origin(spark):
    g, _ = build_grid(spark, [("m", minutes(3), 1.0, None), ("m", minutes(23), 2.0, None)])
    assert [r[0] for r in g.orderBy("idx").select("timestamp").collect()] == [minutes(3), minutes(13), minutes(23)]


@pytest.mark.parametrize("rows", [
    [("m", minutes(0), 1.0, None), ("m", minutes(0), 2.0, None)],
    [("m", minutes(0), 1.0, None), ("m", minutes(15), 2.0, None)],
])
def test_bad_timestamps_give_no_grid(spark, rows):
    g, prof = build_grid(spark, rows)
    assert g.count() == 0
    assert prof.first()["regular"] is False


def test_exact_repeats_are_not_conflicts(spark):
    rows = [("m", minutes(0), 1.0, None)] * 3 + [("m", minutes(10), float("nan"), None), ("m", minutes(10), None, None)]
    g, prof = build_grid(spark, rows)
    assert prof.first()["regular"] is True
    assert g.count() == 2


def test_chunked_grid_equals_single_chunk(spark):
    rows = [("m", minutes(10 * k), float(k), None) for k in range(0, 50) if k % 7 != 3]
    rows += [("x", minutes(10 * k + 5), float(k), None) for k in (0, 1, 40)]
    a, _ = build_grid(spark, rows, chunk_steps=4096)
    b, _ = build_grid(spark, rows, chunk_steps=4)
    assert sorted(a.collect()) == sorted(b.collect())


# -- gap filling ------------------------------------------------------------
def fill_case(spark, values, segments=None, chunk_steps=4096):
    segments = segments or ["all"] * len(values)
    df = spark.createDataFrame(
        [("m", i, s, v) for i, (v, s) in enumerate(zip(values, segments))],
        "entity_id string, idx bigint, segment string, activepower double",
    )
    out = fill.fill_gaps(df, ["activepower"], ["entity_id", "segment"], chunk_steps=chunk_steps)
    return [r[0] for r in out.orderBy("idx").select("activepower").collect()]


@pytest.mark.parametrize("chunk_steps", [4096, 2, 1])
def test_fill_edges_and_interior(spark, chunk_steps):
    got = fill_case(spark, [None, 10.0, None, None, 40.0, None], chunk_steps=chunk_steps)
    assert got == pytest.approx([10, 10, 20, 30, 40, 40])


def test_fill_all_missing_stays_missing(spark):
    assert fill_case(spark, [None, None]) == [None, None]


@pytest.mark.parametrize("chunk_steps", [4096, 3])
def test_fill_never_crosses_the_split(spark, chunk_steps):
    got = fill_case(spark, [10.0, None, None, 40.0], ["train", "train", "test", "test"], chunk_steps)
    assert got == pytest.approx([10, 10, 40, 40])


def test_fill_is_idempotent_and_keeps_observed_values(spark):
    vals = [None, 3.0, None, None, None, 7.5, 1.0, None]
    once = fill_case(spark, vals, chunk_steps=3)
    assert fill_case(spark, once, chunk_steps=3) == pytest.approx(once)
    assert all(o == v for o, v in zip(once, vals) if v is not None)


# -- calendar and scaling -----------------------------------------------------
def test_calendar_features(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 10, 0, 0),), (dt.datetime(2026, 5, 31, 23, 50),), (dt.datetime(2026, 6, 1, 0, 0),)],
        "timestamp timestamp_ntz",
    )
    got = [(r["hour"], r["weekday"]) for r in features.calendar_features(df).collect()]
    assert got == [(0, 1), (23, 6), (0, 0)]


def test_scale_then_unscale(spark):
    scalers = spark.createDataFrame(
        [("m", "target", g, 10.0, 20.0) for g in C.GAUGES],
        "entity_id string, kind string, variable string, shift double, span double",
    )
    t = features.target_scalers(scalers)
    df = spark.createDataFrame([("m", 10.0, 30.0, 40.0)], "entity_id string, activepower double, totalpowerfactor double, voltaje_promedio double")
    s = features.scale_gauges(df, t).first()
    assert (s["activepower"], s["totalpowerfactor"], s["voltaje_promedio"]) == (0.0, 1.0, 1.5)
    back = features.unscale_gauges(features.scale_gauges(df, t), t).first()
    assert (back["activepower"], back["totalpowerfactor"], back["voltaje_promedio"]) == (10.0, 30.0, 40.0)


def test_zero_span_scales_to_null(spark):
    scalers = spark.createDataFrame(
        [("m", "target", g, 1.0, 0.0) for g in C.GAUGES], "entity_id string, kind string, variable string, shift double, span double"
    )
    df = spark.createDataFrame([("m", 5.0, 5.0, 5.0)], "entity_id string, activepower double, totalpowerfactor double, voltaje_promedio double")
    assert features.scale_gauges(df, features.target_scalers(scalers)).first()["activepower"] is None


def test_covariates_only_for_meters_with_calendar_scalers(spark):
    scalers = spark.createDataFrame(
        [("a", "covariate", "hour", 0.0, 23.0), ("a", "covariate", "weekday", 0.0, 6.0)],
        "entity_id string, kind string, variable string, shift double, span double",
    )
    g = spark.createDataFrame([("a", T0), ("b", T0)], "entity_id string, timestamp timestamp_ntz")
    got = {r["entity_id"]: (r["uses_covariates"], r["weekday_scaled"])
           for r in features.attach_covariates(g, features.covariate_scalers(scalers)).collect()}
    assert got["a"] == (True, pytest.approx(1 / 6))
    assert got["b"] == (False, None)


# -- drift --------------------------------------------------------------------
def test_drift_forecast_steps(spark):
    o = spark.createDataFrame([("m", T0, 100.0, 2.0)], "entity_id string, origin timestamp_ntz, anchor double, slope double")
    rows = drift_forecast(o, "anchor", "slope").orderBy("step").collect()
    assert len(rows) == 144
    assert rows[0]["value"] == 102.0 and rows[-1]["value"] == 388.0
    assert rows[0]["timestamp"] == minutes(10)


@pytest.mark.parametrize("chunk_steps", [4096, 3])
def test_counter_resets(spark, chunk_steps):
    counter = [10.0, 12.0, None, None, 15.0, 0.5, 1.0, None, 1.0, 0.2]
    rows = [("m", minutes(10 * k), 1.0, c) for k, c in enumerate(counter)]
    g, _ = build_grid(spark, rows, chunk_steps=chunk_steps)
    got = [(r["idx"], r["previous"], r["value"]) for r in grid.counter_resets(g, chunk_steps).orderBy("idx").collect()]
    assert got == [(5, 15.0, 0.5), (9, 1.0, 0.2)]


def test_grid_ignores_the_session_time_zone(spark):
    """Wall-clock steps stay 10 minutes apart across a daylight-saving jump."""
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        base = dt.datetime(2026, 3, 8, 1, 30)
        rows = [("m", base, 1.0, None), ("m", base + dt.timedelta(minutes=60), 7.0, None)]
        g, prof = build_grid(spark, rows)
        got = [(r["idx"], r["timestamp"]) for r in g.orderBy("idx").collect()]
        assert got == [(k, base + dt.timedelta(minutes=10 * k)) for k in range(7)]
        assert prof.first()["n"] == 7
        filled = fill.fill_gaps(g, ["activepower"], ["entity_id"])
        assert [r[0] for r in filled.orderBy("idx").select("activepower").collect()] == pytest.approx([1, 2, 3, 4, 5, 6, 7])
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
