"""The recurrent network: cell arithmetic, rollout, fleet forecasts and fitting.

``plain_forecast`` below is an independent, loop-by-loop implementation of the
network definition used as the reference for the vectorized code and for the
Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import zlib

import numpy as np
import pytest

from gridcast.functions.lstm import Network, final_states, fit_network, last_states, random_cell, rollout
from gridcast.plans import model_jobs
from gridcast.plans import reference_sql as sql
from gridcast.testing.compare import duckdb_tables

from table_folders import data_dir


def sig(x):
    return 1.0 / (1.0 + math.exp(-x))


def plain_run(row, inputs):
    """One run from a zero state over ``inputs``; returns output_len x 3."""
    h_n, k, out = row["hidden"], row["n_inputs"], row["output_len"]
    W, U, b = row["w_input"], row["w_hidden"], row["bias"]
    h = [0.0] * h_n
    c = [0.0] * h_n
    for x in inputs:
        z = [sum(W[r * k + j] * x[j] for j in range(k)) + sum(U[r * h_n + j] * h[j] for j in range(h_n)) + b[r]
             for r in range(4 * h_n)]
        gi = [sig(z[j]) for j in range(h_n)]
        gf = [sig(z[h_n + j]) for j in range(h_n)]
        gg = [math.tanh(z[2 * h_n + j]) for j in range(h_n)]
        go = [sig(z[3 * h_n + j]) for j in range(h_n)]
        c = [gf[j] * c[j] + gi[j] * gg[j] for j in range(h_n)]
        h = [go[j] * math.tanh(c[j]) for j in range(h_n)]
    y = [sum(row["w_head"][r * h_n + j] * h[j] for j in range(h_n)) + row["b_head"][r] for r in range(out * 3)]
    return [y[s * 3 : s * 3 + 3] for s in range(out)]


def plain_forecast(row, history, calendar, horizon=144):
    rows = [list(r) for r in history]
    produced = []
    while len(produced) < horizon:
        block = plain_run(row, rows[-row["input_len"]:])
        for s, y in enumerate(block):
            step = len(produced)
            produced.append(y)
            feats = list(y) + (list(calendar[step]) if row["n_inputs"] == 5 and step < len(calendar) else [])
            rows.append(feats)
    return produced[:horizon]


def test_one_unit_cell():
    net = Network(3, 1, 1, 1, np.array([[0.1], [0.2], [0.3], [0.4]]), np.array([[0.5], [0.6], [0.7], [0.8]]),
                  np.array([0.0, 1.0, 0.0, 0.0]), np.zeros((3, 1)), np.zeros(3))
    window = np.array([[0.0], [0.5], [1.0]])
    (h,), (c,) = last_states(net.w_input[None], net.w_hidden[None], net.bias[None], window[None])
    assert h[0] == pytest.approx(0.1357106632354673, abs=1e-15)
    assert c[0] == pytest.approx(0.2275301622128646, abs=1e-15)
    assert 2 * h[0] + 0.1 == pytest.approx(0.3714213264709346, abs=1e-15)


def random_row(rng, hidden, n_inputs, input_len, output_len):
    return {
        "hidden": hidden, "n_inputs": n_inputs, "input_len": input_len, "output_len": output_len,
        "w_input": rng.normal(0, 0.5, 4 * hidden * n_inputs).tolist(),
        "w_hidden": rng.normal(0, 0.5, 4 * hidden * hidden).tolist(),
        "bias": rng.normal(0, 0.5, 4 * hidden).tolist(),
        "w_head": rng.normal(0, 0.5, output_len * 3 * hidden).tolist(),
        "b_head": rng.normal(0, 0.5, output_len * 3).tolist(),
    }


@pytest.mark.parametrize("n_inputs,output_len", [(3, 50), (5, 40), (5, 144)])
def test_rollout_matches_plain_loop(n_inputs, output_len):
    rng = np.random.default_rng(7)
    row = random_row(rng, 3, n_inputs, 12, output_len)
    history = rng.random((20, n_inputs))
    calendar = rng.random((144, 2))
    want = plain_forecast(row, history, calendar)
    got = rollout(Network.from_row(row), history, calendar if n_inputs == 5 else None, 144)
    assert got.shape == (144, 3)
    assert np.allclose(got, np.array(want), rtol=1e-12, atol=1e-12)


def _reference_forecast(tables_dir, mode):
    """Forecasts of every ok meter from reference-SQL inputs and the plain loop."""
    con = duckdb_tables(tables_dir)
    status = {r[0] for r in con.execute(
        f"WITH {sql.METER_STATUS_SQL[5:]}".replace("SELECT * FROM status_rows", "") +
        f"SELECT entity_id FROM status_rows WHERE mode = '{mode}' AND status = 'ok'").fetchall()}
    if mode == "future":
        hist_sql = sql.SCALE_HISTORY_SQL
    else:
        hist_sql = sql.INTERPOLATE_SPLIT_SQL
    hist = con.execute(hist_sql).fetchdf()
    cov = con.execute(sql.EXTEND_COVARIATES_SQL).fetchdf()
    scal = con.execute("SELECT * FROM scalers").fetchdf()
    nets = {r["entity_id"]: r for r in con.execute("SELECT * FROM networks").fetchdf().to_dict("records")}
    out = {}
    for e in sorted(status):
        row = nets[e]
        row = {k: (list(v) if hasattr(v, "__len__") and not isinstance(v, str) else v) for k, v in row.items()}
        h = hist[hist.entity_id == e].sort_values("idx")
        tg = {v: scal[(scal.entity_id == e) & (scal.kind == "target") & (scal.variable == v)].iloc[0]
              for v in ("activepower", "totalpowerfactor", "voltaje_promedio")}
        if mode == "backtest":
            h = h[h.segment == "train"]
            for v, r in tg.items():
                h[v] = (h[v] - r["shift"]) / r["span"]
        c = cov[cov.entity_id == e].set_index("timestamp")
        feats = []
        for _, r in h.iterrows():
            f = [r["activepower"], r["totalpowerfactor"], r["voltaje_promedio"]]
            if row["n_inputs"] == 5:
                f += [c.loc[r["timestamp"], "hour_scaled"], c.loc[r["timestamp"], "weekday_scaled"]]
            feats.append(f)
        last_ts = h["timestamp"].iloc[-1]
        future_ts = [last_ts + dt.timedelta(minutes=10 * s) for s in range(1, 145)]
        cal = []
        if row["n_inputs"] == 5:
            hs, ws = (scal[(scal.entity_id == e) & (scal.kind == "covariate") & (scal.variable == v)].iloc[0]
                      for v in ("hour", "weekday"))
            cal = [((t.hour - hs["shift"]) / hs["span"], (t.weekday() - ws["shift"]) / ws["span"]) for t in future_ts]
        y = plain_forecast(row, feats[-row["input_len"]:], cal)
        for s, vals in enumerate(y, start=1):
            for v, val in zip(("activepower", "totalpowerfactor", "voltaje_promedio"), vals):
                out[(e, v, s)] = (future_ts[s - 1], val, val * tg[v]["span"] + tg[v]["shift"])
    return out


@pytest.mark.parametrize("mode", ["future", "backtest"])
def test_fleet_forecast_matches_plain_loop(spark, mode):
    tables_dir = data_dir("sf0.001")
    want = _reference_forecast(tables_dir, mode)
    job = model_jobs.lstm_forecast if mode == "future" else model_jobs.backtest_gauge_forecast
    got = {(r["entity_id"], r["variable"], r["step"]): (r["timestamp"], r["scaled"], r["value"])
           for r in job(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, (ts, s, v) in want.items():
        gts, gs, gv = got[k]
        assert gts == ts
        if s is None or (isinstance(s, float) and math.isnan(s)):
            assert gs is None
        else:
            assert gs == pytest.approx(s, rel=1e-9, abs=1e-9)
            assert gv == pytest.approx(v, rel=1e-9, abs=1e-9)


def periodic_series(seed, days=40):
    """A made-up daily-periodic meter with noise, for fitting tests only."""
    rng = np.random.default_rng(seed)
    t = np.arange(days * 144)
    phase = 2 * np.pi * t / 144
    power = 0.5 + 0.3 * np.sin(phase) + 0.05 * rng.normal(size=t.size)
    pf = 0.6 + 0.1 * np.cos(phase) + 0.03 * rng.normal(size=t.size)
    volt = 0.5 + 0.05 * rng.normal(size=t.size)
    hour = ((t % 144) // 6) / 23.0
    weekday = ((t // 144) % 7) / 6.0
    return np.column_stack([power, pf, volt, hour, weekday])


def test_fit_is_repeatable_and_finite():
    data = periodic_series(1, days=12)
    a = fit_network(data, zlib.crc32(b"m"))
    b = fit_network(data, zlib.crc32(b"m"))
    for name in ("w_input", "w_hidden", "bias", "w_head", "b_head"):
        assert np.array_equal(getattr(a, name), getattr(b, name))
        assert np.all(np.isfinite(getattr(a, name)))


def test_fit_beats_repeating_the_last_day():
    wins = 0
    for seed in range(5):
        data = periodic_series(seed)
        train, test = data[:-144], data[-144:]
        net = fit_network(train, seed)
        y = rollout(net, train, test[:, 3:], 144)
        naive = train[-144:, :3]
        wins += np.mean((y - test[:, :3]) ** 2) < np.mean((naive - test[:, :3]) ** 2)
    assert wins >= 4


@pytest.mark.parametrize(("stride", "block"), [(4, 512), (4, 3), (1, 7), (9, 5)])
def test_states_of_overlapping_windows_equal_those_of_single_windows(stride, block):
    net = random_cell(5, hidden=6, n_inputs=5, input_len=12, output_len=4)
    data = np.random.default_rng(1).normal(size=(90, 5))
    data[40:50] *= 1e4  # closes gates fully
    origins = np.arange(11, 80, stride)
    windows = np.stack([data[o - 11 : o + 1] for o in origins])
    one = [np.repeat(w[None], len(origins), axis=0) for w in (net.w_input, net.w_hidden, net.bias)]
    assert np.allclose(final_states(net, data, origins, block), last_states(*one, windows)[0], rtol=0, atol=1e-12)
