"""Backtests from many origins: one for each whole day of a meter's holdout.

Every origin sees its own past only.  A gap that an origin cuts in two is
filled from each side by itself, so the same step can have one value as an
input of a later origin and another as an actual of an earlier one.  The
observations around each step are found once, and each origin then decides
which of them it may use; the series isn't filled again for every origin.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps
from gridcast.operators import features, metrics
from gridcast.operators import forecast as fc
from gridcast.operators.grid import split_columns
from gridcast.operators.ranges import filled, with_neighbours
from gridcast.plans.fleet import Fleet
from gridcast.plans.meter_facts import fleet_with_facts
from gridcast.session import new_run_dir

# Simple forecasts to compare networks with: the value so many steps before.
REPEATS = {"last_day": C.HORIZON, "last_week": 7 * C.HORIZON}
METHODS = ("network", *REPEATS)
WAPES = tuple(f"wape_{m}" for m in METHODS)


def origin_bounds(fleet: Fleet) -> DataFrame:
    """Per meter: its number of origins and the grid steps they read, from the oldest input to the last actual."""
    n_test, n_train, _, _ = split_columns(test_fraction=fleet.test_fraction)
    meters = fleet.profile.select(C.KEY, "start", "n", n_train.alias("n_train"), F.floor(n_test / fleet.horizon).cast("bigint").alias("origins"))
    reach = F.greatest("input_len", F.lit(max(REPEATS.values())))
    return meters.join(fleet.networks.select(C.KEY, "input_len"), C.KEY).where("origins > 0").withColumns({
        "lo": F.greatest(F.lit(0).cast("bigint"), F.col("n_train") - reach),
        "hi": F.col("n_train") + F.col("origins") * fleet.horizon - 1,
        "seg_lo": F.lit(0).cast("bigint"),
        "seg_hi": F.col("n") - 1,
    })


def _first_step(horizon: int):
    """Grid step at which the row's origin begins."""
    return F.col("n_train") + (F.col("origin") - 1) * horizon


def past_rows(rows: DataFrame, reach, horizon: int = C.HORIZON) -> DataFrame:
    """Each of ``rows`` for every origin that it lies at most ``reach`` steps before, filled from that origin's past."""
    days = (F.col("idx") - F.col("n_train")) / horizon
    first = F.greatest(F.lit(1), F.floor(days).cast("int") + 2)
    last = F.least(F.col("origins").cast("int"), F.floor(days + reach / horizon).cast("int") + 1)
    each = rows.where(first <= last).withColumn("origin", F.explode(F.sequence(first, last)))
    return each.withColumns({g: filled(g, until=_first_step(horizon)) for g in C.GAUGES})


def actual_rows(rows: DataFrame, horizon: int = C.HORIZON) -> DataFrame:
    """Test rows with the one origin whose day they lie in, filled from that origin on: ``origin, step`` and the gauges."""
    day = F.floor((F.col("idx") - F.col("n_train")) / horizon).cast("int") + 1
    test = rows.where("idx >= n_train").withColumn("origin", day)
    return test.withColumn("step", (F.col("idx") - _first_step(horizon) + 1).cast("int")).withColumns(
        {g: filled(g, since=_first_step(horizon)) for g in C.GAUGES}
    )


def _forecasts(fleet: Fleet, rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """entity_id, origin, variable, step, predicted by each meter's stored network."""
    inputs = features.scale_gauges(past_rows(rows, F.col("input_len"), fleet.horizon), fleet.targets)
    inputs = features.attach_covariates(inputs, fleet.covariates).withColumn("pos", F.col("idx") - _first_step(fleet.horizon))
    steps = bounds.select(C.KEY, "start", "n_train", F.explode(F.sequence(F.lit(1), F.col("origins").cast("int"))).alias("origin"))
    steps = steps.join(fleet.covariates.select(C.KEY), C.KEY, "left_semi").select("*", F.explode(F.sequence(F.lit(1), F.lit(fleet.horizon))).alias("step"))
    ahead = features.attach_covariates(steps.withColumn(C.TS, add_steps("start", _first_step(fleet.horizon) + F.col("step") - 1)), fleet.covariates)
    scaled = fc.network_forecast(
        inputs.select(C.KEY, "origin", "pos", *fc.STEP_INPUTS), fleet.networks,
        ahead.select(C.KEY, "origin", "step", *fc.CALENDAR_INPUTS), fleet.horizon,
    )
    return fc.unscale_long(scaled, fleet.targets).select(C.KEY, "origin", "variable", "step", F.col("value").alias("predicted"))


def _repeats(rows: DataFrame, horizon: int) -> DataFrame:
    """entity_id, origin, step and what repeating an earlier day forecasts for active power."""
    past = past_rows(rows, F.lit(max(REPEATS.values())), horizon).withColumn("back", _first_step(horizon) - F.col("idx"))
    found = [F.max(F.when(F.col("lag") == lag, F.col("activepower"))).alias(name) for name, lag in REPEATS.items()]
    # A value so many steps before the origin is repeated at the step that lies one lag later.
    lags = F.array(*[F.lit(lag) for lag in REPEATS.values()])
    each = past.select(C.KEY, "origin", "back", "activepower", F.explode(lags).alias("lag")).withColumn("step", (F.col("lag") - F.col("back") + 1).cast("int"))
    return each.where(F.col("step").between(1, horizon)).groupBy(C.KEY, "origin", "step").agg(*found)


def rolling_pairs(spark: SparkSession, tables_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Actuals and forecasts of every holdout day, written as a table.

    One row per meter that a backtest can run for, origin, gauge and step:
    ``entity_id, origin, variable, step, timestamp, actual, predicted``, and for
    active power ``last_day`` and ``last_week``.  A caller that already has the
    readings' clock ``profile`` can pass it on.
    """
    fleet = fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST, profile=profile)
    run = new_run_dir(spark, "rolling-backtest")
    bounds = origin_bounds(fleet)
    path = os.path.join(run, "steps")
    with_neighbours(fleet.clean, bounds).write.parquet(path)
    rows = spark.read.parquet(path)
    actuals = actual_rows(rows, fleet.horizon).join(_repeats(rows, fleet.horizon), [C.KEY, "origin", "step"], "left")
    actuals = actuals.unpivot([C.KEY, "origin", "step", C.TS, *REPEATS], list(C.GAUGES), "variable", "actual")
    pairs = actuals.join(_forecasts(fleet, rows, bounds), [C.KEY, "origin", "variable", "step"], "left")
    of_power = F.col("variable") == "activepower"
    path = os.path.join(run, "pairs")
    pairs.withColumns({name: F.when(of_power, F.col(name)) for name in REPEATS}).write.parquet(path)
    return spark.read.parquet(path)


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of each meter's stored network on every whole holdout day, not only the first."""
    pairs = rolling_pairs(spark, tables_dir)
    by = (C.KEY, "origin")
    mapes = metrics.mape(pairs, (*by, "variable")).groupBy(*by).pivot("variable", list(C.GAUGES)).agg(F.first("mape"))
    starts = pairs.groupBy(*by).agg(F.min(C.TS).alias("forecast_start"))
    scored = starts.join(mapes, list(by)).join(metrics.wape(pairs.where("variable = 'activepower'"), by), list(by))
    return metrics.with_confidence(scored).select(
        *by, "forecast_start", *[F.col(g).alias(f"mape_{g}") for g in C.GAUGES], "wape_activepower", "confidence"
    )


def forecast_interval(spark: SparkSession, tables_dir: str, coverage: float = 0.8) -> DataFrame:
    """The next-day gauge forecast with a band that held ``coverage`` of the errors on past holdout days."""
    by = [C.KEY, "variable", "step"]
    error = F.col("actual") - F.col("predicted")
    shares = F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2))
    # Exact quantiles, linear between neighbours; a step has one error for each holdout day.
    readings = Fleet(spark, tables_dir)
    readings.keep("profile")
    errors = rolling_pairs(spark, tables_dir, readings.profile).groupBy(*by).agg(F.percentile(error, shares).alias("band"), F.count(error).cast("int").alias("errors"))
    ahead = fleet_with_facts(spark, tables_dir, C.MODE_FUTURE, profile=readings.profile).gauge_forecast(C.MODE_FUTURE)
    return ahead.join(errors, by, "left").select(
        *by, C.TS, "value", (F.col("value") + F.col("band")[0]).alias("lower"), (F.col("value") + F.col("band")[1]).alias("upper"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
    )


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each meter's network beats repeating yesterday or last week, on the holdout days that all three can forecast."""
    pairs = rolling_pairs(spark, tables_dir).where("variable = 'activepower'").withColumnRenamed("predicted", "network")
    missing = F.greatest(*[F.col(c).isNull() for c in ("actual", *METHODS)])
    days = pairs.groupBy(C.KEY, "origin").agg(
        (~F.bool_or(missing)).alias("counts"), F.sum(F.abs("actual")).alias("total"),
        *[F.sum(F.abs(F.col("actual") - F.col(m))).alias(m) for m in METHODS],
    )
    counted = {c: F.sum(F.when(F.col("counts"), F.col(c))) for c in ("total", *METHODS)}
    meters = days.groupBy(C.KEY).agg(
        F.count_if("counts").cast("int").alias("days"), *[F.try_divide(100 * counted[m], counted["total"]).alias(f"wape_{m}") for m in METHODS]
    )
    least = F.least(*WAPES)
    best = F.coalesce(*[F.when(F.col(w) == least, F.lit(m)) for w, m in zip(WAPES, METHODS, strict=True)])
    return meters.select(C.KEY, "days", *WAPES, best.alias("best"))
