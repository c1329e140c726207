"""Resumable fleet runs: backtest or next-day forecast for every meter.

One entry point, :func:`run_fleet`, takes the mode and an optional list of
buildings and writes three tables into a run folder:

* ``meters``    one row per meter with its status (why a forecast cannot run),
* ``series``    chart data per ok meter and measure (context, actual, forecast),
* ``scorecard`` one row per meter with errors, confidence and caveat.

The run is split into steps whose outputs are committed before the step is
recorded in the run's progress table, so a restarted run skips finished
steps and redoes an interrupted one in place:

1. ``meters``   -- status and per-meter facts (aggregations over readings).
2. ``prepared`` -- the grid rows a forecast needs, filled, for ok meters.
   This is the lineage cut: later steps read it instead of recomputing from
   the raw feed.
3. ``forecast``, ``series`` and ``metrics`` -- for all ok meters at once.
4. ``scorecard`` -- status joined with the metrics.

Each step is one Spark job over the whole fleet, so its tasks grow in number
with the fleet and not in size.  The run folder keeps what the run was asked
for; resuming it with anything else is an error.  A bad meter only gets a
status; it never fails the run.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps
from gridcast.functions.columns import confidence_label
from gridcast.operators import metrics
from gridcast.operators.grid import split_columns
from gridcast.operators.readings import measures_long
from gridcast.plans.fleet import Fleet
from gridcast.plans.meter_facts import MetersFleet, meters_table
from gridcast.session import completed_steps, mark_completed, new_run_dir
from gridcast.sources.tables import scan_readings_csv

METRIC_COLUMNS = tuple(f"mape_{m}" for m in C.MEASURES) + ("wape_activepower", "confidence")
SCORECARD_COLUMNS = (C.KEY, "block", "status") + METRIC_COLUMNS + ("uses_covariates", "note")
SERIES_COLUMNS = (C.KEY, "variable", C.TS, "role", "value", "forecast_start")


class _PreparedFleet(Fleet):
    """A :class:`Fleet` whose per-meter facts and grid come from a run's tables."""

    def __init__(self, base: Fleet, meters: DataFrame, prepared: DataFrame, mode: str):
        super().__init__(base.spark, base.tables_dir, base.blocks, base.test_fraction, base.horizon, base.models_dir, base.readings_path)
        self._meters = meters
        self._prepared = prepared
        self._mode = mode
        self._stored_forecast: DataFrame | None = None

    def use_forecast(self, forecast: DataFrame) -> None:
        """Serve :meth:`gauge_forecast` from an already written forecast."""
        self._stored_forecast = forecast

    def gauge_forecast(self, mode: str) -> DataFrame:
        if self._stored_forecast is not None:
            return self._stored_forecast
        return super().gauge_forecast(mode)

    @cached_property
    def status(self) -> DataFrame:
        return self._meters.select(F.lit(self._mode).alias("mode"), C.KEY, "block", "status", "grid_rows")

    @cached_property
    def profile(self) -> DataFrame:
        return self._meters.where(F.col("regular")).select(C.KEY, "start", "end", "n", "regular")

    @cached_property
    def last_observed(self) -> DataFrame:
        return self._meters.select(C.KEY, F.col("last_counter").alias("value"))

    @cached_property
    def split(self) -> DataFrame:
        return self._prepared.select(
            C.KEY, C.TS, "idx", "n", "n_train", "segment", "step",
            *[F.col(f"raw_{g}").alias(g) for g in C.GAUGES], C.COUNTER,
        )

    @cached_property
    def filled_split(self) -> DataFrame:
        return self._prepared.select(C.KEY, C.TS, "idx", "n", "n_train", "segment", "step", *C.GAUGES, C.COUNTER)

    @cached_property
    def filled_history(self) -> DataFrame:
        return self.filled_split

    def history_rows(self, mode: str) -> DataFrame:
        rows = self.filled_split
        return rows.where(F.col("segment") == "train") if mode == C.MODE_BACKTEST else rows

    @cached_property
    def horizon_head(self) -> DataFrame:
        t = self.filled_split.where((F.col("segment") == "test") & (F.col("step") <= self.horizon))
        return t.select(C.KEY, F.col("step").cast("int").alias("step"), C.TS, *C.MEASURES)

    def context_source(self, mode: str, context_steps: int) -> DataFrame:
        s = self.split
        if mode == C.MODE_BACKTEST:
            return s.where((F.col("segment") == "train") & (F.col("idx") >= F.col("n_train") - context_steps))
        return s.where(F.col("idx") >= F.col("n") - context_steps)


def _prepared_rows(fleet: Fleet, mode: str, context_steps: int) -> DataFrame:
    """Filled grid rows a forecast of ``mode`` reads, for ok meters.

    Only the context, the network's input window and (backtest) the first
    test day are generated and filled, so the work follows the forecast, not
    the length of each meter's grid.
    """
    ok = fleet.ok(mode)
    lengths = fleet.networks.select(
        C.KEY, F.greatest(F.lit(context_steps), F.col("input_len")).cast("bigint").alias("length")
    )
    parts = [(fleet.history_bounds(mode, lengths, ok), "train" if mode == C.MODE_BACKTEST else None)]
    if mode == C.MODE_BACKTEST:
        parts.append((fleet.test_bounds(ok), "test"))
    out = None
    for bounds, segment in parts:
        filled = fleet.filled_range(bounds)
        if segment is None:
            seg, step = split_columns(test_fraction=fleet.test_fraction)[2:]
        else:
            seg = F.lit(segment)
            step = F.when(F.lit(segment) == "test", F.col("idx") - F.col("n_train") + 1).cast("bigint")
        part = filled.select(
            C.KEY, C.TS, "idx", "n", "n_train", seg.alias("segment"), step.alias("step"),
            *[f"raw_{g}" for g in C.GAUGES], *C.GAUGES, C.COUNTER,
        )
        out = part if out is None else out.unionByName(part)
    return out


def _series(pf: _PreparedFleet, mode: str, context_steps: int) -> DataFrame:
    from gridcast.plans.series_jobs import context_rows

    ctx = context_rows(pf, mode, context_steps).withColumn("role", F.lit("context"))
    gauges = pf.gauge_forecast(mode).select(C.KEY, "variable", C.TS, "value")
    if mode == C.MODE_BACKTEST:
        energy = pf.drift_stored
    else:
        energy = pf.drift_latest
    energy = energy.select(C.KEY, F.lit(C.COUNTER).alias("variable"), C.TS, "value")
    parts = [ctx.select(C.KEY, "variable", C.TS, "role", "value"),
             gauges.unionByName(energy).withColumn("role", F.lit("forecast")).select(C.KEY, "variable", C.TS, "role", "value")]
    if mode == C.MODE_BACKTEST:
        head = pf.horizon_head.join(pf.ok(mode), C.KEY, "left_semi")
        act = measures_long(head.select(C.KEY, C.TS, *C.MEASURES)).withColumn("role", F.lit("actual"))
        parts.append(act.select(C.KEY, "variable", C.TS, "role", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    starts = pf.origins(mode).select(C.KEY, add_steps(F.col("origin"), F.lit(1)).alias("forecast_start"))
    return out.join(starts, C.KEY).select(*SERIES_COLUMNS)


def _metrics(pf: _PreparedFleet) -> DataFrame:
    from gridcast.plans.model_jobs import aligned_pairs

    pairs = aligned_pairs(pf)
    m = metrics.mape(pairs).groupBy(C.KEY).pivot("variable", list(C.MEASURES)).agg(F.first("mape"))
    m = m.select(C.KEY, *[F.col(v).alias(f"mape_{v}") for v in C.MEASURES])
    w = metrics.wape(pairs.where(F.col("variable") == "activepower"))
    return m.join(w, C.KEY, "full")


def _check_request(spark: SparkSession, run_dir: str, request: dict) -> None:
    """Stores what a new run is asked for; an old run must have been asked the same."""
    path = os.path.join(run_dir, "request")
    asked = json.dumps(request, sort_keys=True)
    if "request" not in completed_steps(spark, run_dir):
        spark.createDataFrame([(asked,)], "request string").coalesce(1).write.mode("overwrite").parquet(path)
        mark_completed(spark, run_dir, "request")
    before = spark.read.parquet(path).first()["request"]
    if before != asked:
        raise ValueError(f"{run_dir} holds a run of {before}, not of {asked}; use another folder")


def run_fleet(
    spark: SparkSession,
    tables_dir: str,
    mode: str = C.MODE_BACKTEST,
    run_dir: str | None = None,
    blocks: Sequence[str] | None = None,
    context_steps: int = C.CONTEXT_STEPS,
    models_dir: str | None = None,
    readings_csv: str | None = None,
    readings_path: str | None = None,
    profile: DataFrame | None = None,
) -> str:
    """Runs (or resumes) a fleet backtest or next-day forecast; returns the run folder.

    Pass the ``run_dir`` of an interrupted run to resume it: finished steps
    are skipped and nothing is written twice.  The other arguments must then
    be those of the first call.  ``readings_path`` names another readings table
    to forecast from, ``readings_csv`` headered CSV files; those are first
    written as a table of the run, so they are parsed once.  A caller that already
    has the clock ``profile`` of these readings can pass it on.
    """
    if mode not in (C.MODE_BACKTEST, C.MODE_FUTURE):
        raise ValueError(f"mode must be {C.MODE_BACKTEST!r} or {C.MODE_FUTURE!r}")
    run_dir = run_dir or new_run_dir(spark, f"fleet-{mode}")
    request = {"tables": tables_dir, "mode": mode, "blocks": blocks and sorted(set(blocks)), "context_steps": context_steps,
               "models": models_dir, "readings_csv": readings_csv, "readings": readings_path}
    _check_request(spark, run_dir, request)
    done = completed_steps(spark, run_dir)

    def step(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        path = os.path.join(run_dir, name)
        if name not in done:
            rows().write.mode("overwrite").parquet(path)
            mark_completed(spark, run_dir, name)
        return spark.read.parquet(path)

    if readings_csv:
        readings_path = os.path.join(run_dir, "readings")
        step("readings", lambda: scan_readings_csv(spark, readings_csv))
    fleet = Fleet(spark, tables_dir, blocks, models_dir=models_dir, readings_path=readings_path)
    if profile is not None:
        fleet.profile = profile
    meters = step("meters", lambda: meters_table(fleet, mode))
    prepared = step("prepared", lambda: _prepared_rows(MetersFleet(fleet, meters, mode), mode, context_steps))
    ready = _PreparedFleet(fleet, meters, prepared, mode)
    ready.use_forecast(step("forecast", lambda: _PreparedFleet(fleet, meters, prepared, mode).gauge_forecast(mode)))
    step("series", lambda: _series(ready, mode, context_steps))
    found = step("metrics", lambda: _metrics(ready)) if mode == C.MODE_BACKTEST else None
    step("scorecard", lambda: _scorecard(meters, found))
    return run_dir


def _scorecard(meters: DataFrame, found: DataFrame | None) -> DataFrame:
    """Every meter with its status and, after a backtest, its errors."""
    if found is None:
        missing = {c: F.lit(None).cast("string" if c == "confidence" else "double") for c in METRIC_COLUMNS}
        return meters.withColumns(missing).select(*SCORECARD_COLUMNS)
    ok = F.col("status") == C.STATUS_OK
    scored = meters.join(found, C.KEY, "left").withColumn("confidence", confidence_label("wape_activepower"))
    return scored.withColumns({c: F.when(ok, F.col(c)) for c in METRIC_COLUMNS}).select(*SCORECARD_COLUMNS)


def read_scorecard(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_dir, "scorecard")).select(*SCORECARD_COLUMNS)


def read_series(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_dir, "series")).select(*SERIES_COLUMNS)


def backtest_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet backtest scorecard: per meter, errors of the first holdout day and confidence."""
    return read_scorecard(spark, run_fleet(spark, tables_dir, C.MODE_BACKTEST))


def backtest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of the fleet backtest: context, actual holdout day and forecast."""
    return read_series(spark, run_fleet(spark, tables_dir, C.MODE_BACKTEST))


def forecast_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet next-day forecast summary: status and calendar-input flag per meter."""
    return read_scorecard(spark, run_fleet(spark, tables_dir, C.MODE_FUTURE))


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of the fleet next-day forecast: last week and the next 24 hours."""
    return read_series(spark, run_fleet(spark, tables_dir, C.MODE_FUTURE))


def forecasts_from_csv(spark: SparkSession, tables_dir: str, readings_csv: str) -> DataFrame:
    """Forecasts of the backtest and of the next day on readings that come as CSV files.

    The models and notes come from ``tables_dir``.  One row per mode, meter that
    is ok in it, measure and forecast time.  Both runs read one table, into which the
    files are parsed once, and one clock profile.
    """
    readings_path = os.path.join(new_run_dir(spark, "parsed-readings"), "readings")
    scan_readings_csv(spark, readings_csv).write.parquet(readings_path)
    readings = Fleet(spark, tables_dir, readings_path=readings_path)
    readings.keep("profile")
    out = None
    for mode in (C.MODE_BACKTEST, C.MODE_FUTURE):
        run_dir = run_fleet(spark, tables_dir, mode, readings_path=readings_path, profile=readings.profile)
        rows = read_series(spark, run_dir).where(F.col("role") == "forecast").select(F.lit(mode).alias("mode"), C.KEY, "variable", C.TS, "value")
        out = rows if out is None else out.unionByName(rows)
    return out
