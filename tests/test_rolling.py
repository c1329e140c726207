"""Backtests from many origins against a plain version that fills each origin's past and future anew."""

from __future__ import annotations

import contextlib
import io
import os
import re

import numpy as np
import pandas as pd
import pytest

from gridcast import config as C
from gridcast.functions.lstm import Network, rollout
from gridcast.operators import forecast as fc
from gridcast.plans import fleet_run, rolling
from gridcast.plans.fleet import Fleet

from test_fleet_run import fleet_rows, meter_rows, write_fleet

METER = "SmartMeter_SM_B"


def long_rows():
    """The run tests' fleet with a longer meter B that has gaps across its origins and before its holdout."""
    rows = [r for r in fleet_rows() if r[0] != METER]
    # 3000 steps: 450 for testing, so origins at 2550, 2694 and 2838.
    return rows + meter_rows(METER, 3000, 2, skip={*range(1500, 1560), *range(2540, 2560), *range(2690, 2700), *range(2830, 2836)})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rolling"))
    write_fleet(path, long_rows())
    return path


@pytest.fixture(scope="module")
def pairs(spark, folder):
    return rolling.rolling_pairs(spark, folder).toPandas()


def filled(values):
    return pd.Series(values).interpolate(limit_direction="both").to_numpy()


def grid_of(rows):
    frame = pd.DataFrame(rows, columns=list(C.READING_COLUMNS)).query("entity_id == @METER").set_index(C.TS)
    return frame[list(C.GAUGES)].astype(float).resample("10min").asfreq()


def test_every_origin_is_filled_and_forecast_by_itself(folder, pairs):
    grid = grid_of(long_rows())
    stored = pd.read_parquet(os.path.join(folder, "networks.parquet")).set_index("entity_id").loc[METER]
    scalers = pd.read_parquet(os.path.join(folder, "scalers.parquet")).query("entity_id == @METER and kind == 'target'").set_index("variable")
    shift, span = (scalers.loc[list(C.GAUGES), c].to_numpy() for c in ("shift", "span"))
    net, mine = Network.from_row(stored), pairs[pairs.entity_id == METER]
    assert sorted(mine.origin.unique()) == [1, 2, 3]
    for origin, part in mine.groupby("origin"):
        at = 2550 + 144 * (origin - 1)
        past, ahead = (np.column_stack([filled(x[g]) for g in C.GAUGES]) for x in (grid.iloc[:at], grid.iloc[at:]))
        forecast = rollout(net, ((past - shift) / span)[-net.input_len :], None, C.HORIZON) * span + shift
        for i, gauge in enumerate(C.GAUGES):
            found = part[part.variable == gauge].sort_values("step")
            assert np.allclose(found.actual, ahead[: C.HORIZON, i]) and np.allclose(found.predicted, forecast[:, i])
        power = part[part.variable == "activepower"].sort_values("step")
        assert np.allclose(power.last_day, past[-144:, 0]) and np.allclose(power.last_week, past[-1008:-864, 0])


def test_first_origin_is_the_backtest(spark, folder):
    card = fleet_run.backtest_scorecard(spark, folder).where("status = 'ok'").toPandas().set_index("entity_id")
    first = rolling.rolling_backtest(spark, folder).where("origin = 1").toPandas().set_index("entity_id")
    assert sorted(card.index) == sorted(first.index)
    for column in ("mape_activepower", "mape_totalpowerfactor", "mape_voltaje_promedio", "wape_activepower"):
        assert np.allclose(card[column].astype(float), first.loc[card.index, column].astype(float), equal_nan=True)


def test_later_values_never_change_a_forecast(spark, folder, pairs, tmp_path):
    cut = grid_of(long_rows()).index[2694]
    changed = [(*r[:2], *[v and v * 3 for v in r[2:5]], *r[5:]) if r[0] == METER and r[1] >= cut else r for r in long_rows()]
    write_fleet(str(tmp_path), changed)
    after = rolling.rolling_pairs(spark, str(tmp_path)).toPandas()
    by = ["origin", "variable", "step"]
    before, after = (x[(x.entity_id == METER) & (x.origin <= 2)].sort_values(by) for x in (pairs, after))
    assert np.allclose(before.predicted, after.predicted)
    assert not np.allclose(before.actual, after.actual)


def test_bands_are_quantiles_of_past_errors(spark, folder, pairs):
    found = rolling.forecast_interval(spark, folder, coverage=0.5).toPandas()
    errors = (pairs.actual - pairs.predicted).groupby([pairs.entity_id, pairs.variable, pairs.step])
    low, high = errors.quantile(0.25), errors.quantile(0.75)
    at = pd.MultiIndex.from_frame(found[["entity_id", "variable", "step"]])
    assert np.allclose(found.lower - found.value, low.reindex(at), equal_nan=True)
    assert np.allclose(found.upper - found.value, high.reindex(at), equal_nan=True)
    assert (found.errors == errors.count().reindex(at).fillna(0).to_numpy()).all()


def test_skill_counts_days_that_all_methods_can_forecast(spark, folder, pairs):
    found = rolling.forecast_skill(spark, folder).toPandas().set_index("entity_id")
    power = pairs[pairs.variable == "activepower"].rename(columns={"predicted": "network"})
    for meter, part in power.groupby("entity_id"):
        days = part.groupby("origin").filter(lambda d: d[["actual", *rolling.METHODS]].notna().all(axis=None))
        row = found.loc[meter]
        assert row.days == days.origin.nunique()
        if row.days:
            wapes = [100 * (days.actual - days[m]).abs().sum() / days.actual.abs().sum() for m in rolling.METHODS]
            assert np.allclose([row[f"wape_{m}"] for m in rolling.METHODS], wapes) and row.best == rolling.METHODS[int(np.argmin(wapes))]
        else:
            assert row.best is None


def test_weights_of_a_meter_move_once_for_all_its_origins(spark, folder):
    steps = spark.range(8).selectExpr("string(id) entity_id", "int(id) origin", "1 pos", "1 step", *[f"0.5D {c}" for c in fc.STEP_INPUTS])
    networks = Fleet(spark, folder).networks
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            fc.network_forecast(steps, networks, steps).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput[^\n]*w_head", plan.getvalue())) == 1
