"""Backtest errors of a small made-up fleet equal values worked out in plain Python."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from gridcast import config as C
from gridcast.functions.columns import METER_PARTS
from gridcast.operators import grid, readings
from gridcast.plans import fleet_run, model_jobs, series_jobs
from gridcast.plans.fleet import Fleet

from test_fleet_run import START, fleet_rows, write_fleet

METER = "SmartMeter_SM_B"
# B has 1100 grid steps, the last floor(0.15 * 1100) = 165 of them for testing.
N_TRAIN = 935
OUTPUT_LEN = 50


@pytest.fixture(scope="module")
def known_dir(tmp_path_factory):
    """The fleet of the run tests, with networks that always forecast their head's bias."""
    folder = str(tmp_path_factory.mktemp("known"))
    write_fleet(folder, fleet_rows())
    path = os.path.join(folder, "networks.parquet")
    nets = pd.read_parquet(path)
    nets["w_head"] = [[0.0] * len(w) for w in nets["w_head"]]
    nets["b_head"] = [[0.01 * k for k in range(3 * OUTPUT_LEN)] for _ in range(len(nets))]
    nets.to_parquet(path, index=False)
    return folder


@pytest.fixture(scope="module")
def expected():
    """(variable, step) -> (actual, predicted) of the meter's first test day."""
    scalers = dict(zip(C.GAUGES, ((30.0, 40.0), (0.85, 0.1), (115.0, 10.0))))
    by_step = {(r[1] - START).total_seconds() // 600 - N_TRAIN + 1: r for r in fleet_rows() if r[0] == METER}
    pairs = {}
    for step in range(1, 145):
        row = by_step[step]
        for v, gauge in enumerate(C.GAUGES):
            shift, span = scalers[gauge]
            bias = 0.01 * (((step - 1) % OUTPUT_LEN) * 3 + v)
            pairs[gauge, step] = (row[2 + v], bias * span + shift)
        pairs[C.COUNTER, step] = (row[5], 900.0 + 2.0 * step)
    return pairs


def mape(pairs, variable):
    errors = [abs(a - p) / abs(a) for (v, _), (a, p) in pairs.items() if v == variable]
    return 100 * sum(errors) / len(errors)


def wape(pairs):
    power = [pair for (v, _), pair in pairs.items() if v == "activepower"]
    return 100 * sum(abs(a - p) for a, p in power) / sum(abs(a) for a, _ in power)


def test_every_forecast_value_meets_the_actual_of_its_step(spark, known_dir, expected):
    rows = model_jobs.align_actuals(spark, known_dir).where(f"entity_id = '{METER}'").collect()
    assert len(rows) == len(expected)
    for r in rows:
        actual, predicted = expected[r["variable"], r["step"]]
        assert math.isclose(r["actual"], actual) and math.isclose(r["predicted"], predicted)
        assert r[C.TS] == START + pd.Timedelta(minutes=10 * (N_TRAIN - 1 + r["step"]))


def test_errors_of_the_holdout_day(spark, known_dir, expected):
    found = {r["variable"]: r["mape"] for r in model_jobs.holdout_mape(spark, known_dir).where(f"entity_id = '{METER}'").collect()}
    assert found == pytest.approx({v: mape(expected, v) for v in C.MEASURES})
    row = model_jobs.holdout_wape(spark, known_dir).where(f"entity_id = '{METER}'").first()
    assert row["wape_activepower"] == pytest.approx(wape(expected))


def test_scorecard_metrics_from_parquet_and_from_csv(spark, known_dir, expected, scratch):
    run = fleet_run.run_fleet(spark, known_dir)
    row = fleet_run.read_scorecard(spark, run).where(f"entity_id = '{METER}'").first()
    for v in C.MEASURES:
        assert row[f"mape_{v}"] == pytest.approx(mape(expected, v))
    assert row["wape_activepower"] == pytest.approx(wape(expected))
    assert row["confidence"] == ("Alta" if wape(expected) <= 25 else "Media" if wape(expected) <= 45 else "Limitada")

    csv = os.path.join(scratch, "readings.csv")
    pd.DataFrame(fleet_rows(), columns=list(C.READING_COLUMNS)).to_csv(csv, index=False)
    from_csv = fleet_run.run_fleet(spark, known_dir, readings_csv=csv)
    for read in (fleet_run.read_scorecard, fleet_run.read_series):
        assert sorted(map(repr, read(spark, run).collect())) == sorted(map(repr, read(spark, from_csv).collect()))


def test_one_dominant_id_is_joined_in_parts(spark, known_dir):
    """Most rows belong to one id on unrelated clocks; the regular meters' rows stay as they were."""
    few = Fleet(spark, known_dir)
    hot = spark.range(50_000).selectExpr(
        f"'{C.ENTITY_PREFIX}000000' AS {C.KEY}",
        f"timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(id * 37 AS decimal(18, 6))) AS {C.TS}",
        *[f"CAST(id AS double) AS {m}" for m in C.MEASURES], f"CAST(NULL AS timestamp_ntz) AS {C.RECEIVED}",
    )
    many = readings.distinct_readings(few.clean.unionByName(hot))
    profile = readings.clock_profile(many)
    for build in (grid.observed_positions, grid.regular_grid):
        assert build(many, profile).exceptAll(build(few.distinct, few.profile)).count() == 0
        assert build(few.distinct, few.profile).exceptAll(build(many, profile)).count() == 0
    off = readings.off_grid_readings(hot).count()
    assert off == sum(37 * k % 600 != 0 for k in range(50_000))
    parts = readings.distinct_readings(hot).select(readings.part_of().alias("part")).distinct().count()
    assert parts == METER_PARTS
    plan = series_jobs.select_entities(spark, known_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "part#" in plan[plan.index("Join LeftSemi"):].splitlines()[0]
