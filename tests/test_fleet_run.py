"""Fleet runs over a small made-up fleet: statuses, shapes, resume, no leakage."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from gridcast import config as C
from gridcast.plans import fleet_run

START = dt.datetime(2026, 3, 1)


def meter_rows(entity, n, seed, skip=(), counter=True, offset_minutes=0):
    """Made-up readings of one meter: daily-periodic gauges and a rising counter."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        if k in skip:
            continue
        ts = START + dt.timedelta(minutes=10 * k + offset_minutes)
        day = np.sin(2 * np.pi * k / 144)
        rows.append((entity, ts, 50 + 20 * day + rng.normal(), 0.9 + 0.02 * day, 120 + rng.normal(),
                     1000.0 + 2.5 * k if counter else None, ts + dt.timedelta(minutes=2)))
    return rows


def network(entity, rng, n_inputs, hidden=2, input_len=10, output_len=50):
    return (entity, input_len, output_len, hidden, n_inputs,
            rng.normal(0, 0.3, 4 * hidden * n_inputs).tolist(), rng.normal(0, 0.3, 4 * hidden * hidden).tolist(),
            rng.normal(0, 0.3, 4 * hidden).tolist(), rng.normal(0, 0.3, output_len * 3 * hidden).tolist(),
            rng.normal(0.5, 0.1, output_len * 3).tolist())


def write_fleet(folder, readings_rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(C.READING_COLUMNS)
    pd.DataFrame(readings_rows, columns=cols).to_parquet(
        os.path.join(folder, "readings.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    rng = np.random.default_rng(0)
    sc = []
    for e in ("A", "B", "C", "D0", "E", "F", "G"):
        if e == "D0":
            continue
        for g, (shift, span) in zip(C.GAUGES, ((30.0, 40.0), (0.85, 0.1), (115.0, 10.0))):
            sc.append((f"SmartMeter_SM_{e}", "target", g, shift, span))
    for e in ("A", "G"):
        sc += [(f"SmartMeter_SM_{e}", "covariate", "hour", 0.0, 23.0), (f"SmartMeter_SM_{e}", "covariate", "weekday", 0.0, 6.0)]
    pd.DataFrame(sc, columns=["entity_id", "kind", "variable", "shift", "span"]).to_parquet(
        os.path.join(folder, "scalers.parquet"), index=False)
    nets = [network("SmartMeter_SM_A", rng, 5), network("SmartMeter_SM_B", rng, 3), network("SmartMeter_SM_C", rng, 3),
            network("SmartMeter_SM_E", rng, 3), network("SmartMeter_SM_F", rng, 3), network("SmartMeter_SM_G", rng, 5)]
    pd.DataFrame(nets, columns=["entity_id", "input_len", "output_len", "hidden", "n_inputs", "w_input", "w_hidden",
                                "bias", "w_head", "b_head"]).to_parquet(os.path.join(folder, "networks.parquet"), index=False)
    drift = [(f"SmartMeter_SM_{e}", 900.0, 2.0) for e in ("A", "B", "C", "E", "F", "G")]
    pd.DataFrame(drift, columns=["entity_id", "anchor", "slope"]).to_parquet(os.path.join(folder, "drift.parquet"), index=False)
    # A made-up caveat for one building.
    pd.DataFrame([("A", "Nota de prueba\ncon dos líneas")], columns=["block", "note"]).to_parquet(
        os.path.join(folder, "notes.parquet"), index=False)


def fleet_rows(test_shift=0.0):
    rows = meter_rows("SmartMeter_SM_A", 1300, 1, skip={5, 6, 7, 1200})
    rows += meter_rows("SmartMeter_SM_B", 1100, 2, skip=set(range(300, 340)))
    rows += meter_rows("SmartMeter_SM_C", 1000, 3, offset_minutes=0)[:-1] + [meter_rows("SmartMeter_SM_C", 1, 3, offset_minutes=5)[0]]
    rows += meter_rows("SmartMeter_SM_D0", 1000, 4)
    rows += meter_rows("SmartMeter_SM_F", 500, 5)
    rows += meter_rows("SmartMeter_SM_G", 1200, 6, counter=False)
    if test_shift:
        out = []
        for r in rows:
            e, ts = r[0], r[1]
            n = {"SmartMeter_SM_A": 1300, "SmartMeter_SM_B": 1100}.get(e)
            k = (ts - START) // dt.timedelta(minutes=10)
            if n and k >= n - int(np.floor(0.15 * n)):
                r = (e, ts, r[2] + test_shift, r[3] + test_shift, r[4] + test_shift, r[5], r[6])
            out.append(r)
        rows = out
    return rows


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fleet"))
    write_fleet(folder, fleet_rows())
    return folder


def test_backtest_statuses_and_shapes(spark, fleet_dir):
    run = fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST)
    sc = {r["entity_id"]: r for r in fleet_run.read_scorecard(spark, run).collect()}
    status = {e[len("SmartMeter_SM_"):]: r["status"] for e, r in sc.items()}
    assert status == {"A": "ok", "B": "ok", "C": "bad_timestamps", "D0": "no_model", "E": "no_data", "F": "too_short", "G": "ok"}
    assert sc["SmartMeter_SM_A"]["note"] == "Nota de prueba\ncon dos líneas"
    assert sc["SmartMeter_SM_A"]["uses_covariates"] and not sc["SmartMeter_SM_B"]["uses_covariates"]
    assert sc["SmartMeter_SM_C"]["confidence"] is None and sc["SmartMeter_SM_A"]["confidence"] is not None
    series = fleet_run.read_series(spark, run)
    counts = {r["entity_id"]: r["count"] for r in series.groupBy("entity_id").count().collect()}
    n_train = {"A": 1300 - 195, "B": 1100 - 165, "G": 1200 - 180}
    for e, nt in n_train.items():
        assert counts[f"SmartMeter_SM_{e}"] == 4 * (min(1008, nt) + 288)
    assert counts["SmartMeter_SM_A"] == 5184


def test_future_shapes_and_missing_counter(spark, fleet_dir):
    run = fleet_run.run_fleet(spark, fleet_dir, C.MODE_FUTURE)
    sc = {r["entity_id"]: r for r in fleet_run.read_scorecard(spark, run).collect()}
    assert sc["SmartMeter_SM_G"]["status"] == "all_missing"
    assert all(r["confidence"] is None and r["wape_activepower"] is None for r in sc.values())
    counts = {r["entity_id"]: r["count"] for r in fleet_run.read_series(spark, run).groupBy("entity_id").count().collect()}
    # F is too short for a backtest but long enough for its network's input window.
    assert sc["SmartMeter_SM_F"]["status"] == "ok"
    assert counts == {"SmartMeter_SM_A": 4 * (1008 + 144), "SmartMeter_SM_B": 4 * (1008 + 144),
                      "SmartMeter_SM_F": 4 * (500 + 144)}


def test_interrupted_run_resumes_without_duplicates(spark, fleet_dir, monkeypatch, scratch):
    clean = fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST, os.path.join(scratch, "clean"))
    run_dir = os.path.join(scratch, "resumed")
    real = fleet_run.mark_completed

    def crash_after_prepared(spark_, run_dir_, step):
        real(spark_, run_dir_, step)
        if step == "prepared":
            raise RuntimeError("stopped")

    monkeypatch.setattr(fleet_run, "mark_completed", crash_after_prepared)
    with pytest.raises(RuntimeError):
        fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST, run_dir)
    monkeypatch.setattr(fleet_run, "mark_completed", real)
    fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST, run_dir)
    fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST, run_dir)
    for read in (fleet_run.read_scorecard, fleet_run.read_series):
        a = sorted(map(repr, read(spark, clean).collect()))
        b = sorted(map(repr, read(spark, run_dir).collect()))
        assert a == b


def test_a_run_is_resumed_only_with_the_same_request(spark, fleet_dir, scratch):
    run_dir = os.path.join(scratch, "run")
    fleet_run.run_fleet(spark, fleet_dir, C.MODE_FUTURE, run_dir, ["A"])
    with pytest.raises(ValueError, match="use another folder"):
        fleet_run.run_fleet(spark, fleet_dir, C.MODE_FUTURE, run_dir, ["B"])


def test_a_fleet_without_any_ready_meter_has_empty_series(spark, fleet_dir):
    run = fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST, blocks=["F"])
    assert fleet_run.read_series(spark, run).count() == 0
    assert {r["status"] for r in fleet_run.read_scorecard(spark, run).collect()} <= {"too_short", "no_data"}


def test_test_values_never_reach_the_forecast(spark, fleet_dir, tmp_path):
    shifted = str(tmp_path / "shifted")
    write_fleet(shifted, fleet_rows(test_shift=7.0))
    a = fleet_run.read_series(spark, fleet_run.run_fleet(spark, fleet_dir, C.MODE_BACKTEST)).where("role = 'forecast'")
    b = fleet_run.read_series(spark, fleet_run.run_fleet(spark, shifted, C.MODE_BACKTEST)).where("role = 'forecast'")
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_forecasts_from_csv_parse_the_files_once(spark, tmp_path, monkeypatch):
    folder, parsed = str(tmp_path / "tables"), []
    write_fleet(folder, fleet_rows())
    files = str(tmp_path / "csv")
    spark.read.parquet(f"{folder}/readings.parquet").write.option("header", True).csv(files)
    scan = fleet_run.scan_readings_csv
    monkeypatch.setattr(fleet_run, "scan_readings_csv", lambda *args: parsed.append(args) or scan(*args))
    found = fleet_run.forecasts_from_csv(spark, folder, files)
    columns = [C.KEY, "variable", C.TS, "value"]
    for mode, job in ((C.MODE_BACKTEST, fleet_run.backtest_series), (C.MODE_FUTURE, fleet_run.forecast_series)):
        want = job(spark, folder).where("role = 'forecast'").select(*columns).collect()
        assert want and sorted(map(repr, found.where(found.mode == mode).select(*columns).collect())) == sorted(map(repr, want))
    assert len(parsed) == 1
