"""Fitting jobs: per-meter scalers, energy drift and forecast networks.

All three read only the train segment of each meter's holdout split, so a
backtest with the fitted models never sees its own test day.  Scalers and
drift are plain aggregations.  Networks are fitted on
pieces of a meter's train segment, whose sums are then added up, so a long
series takes more tasks and not larger ones.
"""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config as C
from gridcast import config as config_module
from gridcast.functions import lstm as lstm_module
from gridcast.functions.columns import add_steps
from gridcast.functions.shipping import ship_with_tasks
from gridcast.operators.features import calendar_features
from gridcast.operators.grid import counter_resets, split_columns
from gridcast.operators.metrics import mape
from gridcast.operators.pieces import filled_steps, on_pieces
from gridcast.plans.fleet import Fleet
from gridcast.plans.model_jobs import fitted_drift, fitted_lines, holdout_wape
from gridcast.session import completed_steps, mark_completed, new_run_dir
from gridcast.sources import tables

NETWORK_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField("input_len", T.IntegerType()),
        T.StructField("output_len", T.IntegerType()),
        T.StructField("hidden", T.IntegerType()),
        T.StructField("n_inputs", T.IntegerType()),
        *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("w_input", "w_hidden", "bias", "w_head", "b_head")],
    ]
)


WEEK_STEPS = 7 * 24 * 60 // C.STEP_MINUTES


def _min_max_rows(df: DataFrame, columns, kind: str) -> DataFrame:
    """shift = min, span = max - min (1 when equal) per meter and column; NULL without values."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    g = df.groupBy(C.KEY).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("variable"),
                F.col(f"lo_{c}").cast("double").alias("shift"),
                F.when(F.col(f"hi_{c}") > F.col(f"lo_{c}"), (F.col(f"hi_{c}") - F.col(f"lo_{c}")).cast("double"))
                .when(F.col(f"hi_{c}").isNotNull(), F.lit(1.0))
                .alias("span"),
            )
            for c in columns
        ]
    )
    return g.select(C.KEY, F.lit(kind).alias("kind"), F.explode(rows).alias("r")).select(
        C.KEY, "kind", "r.variable", "r.shift", "r.span"
    )


def fitted_scalers(fleet: Fleet, with_calendar: bool = False) -> DataFrame:
    """Min-max scalers of the gauges (and optionally calendar inputs) on train rows."""
    train = fleet.observed_split.where(F.col("segment") == "train")
    out = _min_max_rows(train.select(C.KEY, *C.GAUGES), C.GAUGES, "target")
    if with_calendar:
        # Hours and weekdays repeat after a week, so its steps give the range of any longer segment.
        n_train = split_columns(test_fraction=fleet.test_fraction)[1]
        last = F.least(n_train, F.lit(WEEK_STEPS)) - 1
        week = fleet.profile.where(F.col("regular")).select(C.KEY, "start", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("idx"))
        cal = calendar_features(week.select(C.KEY, add_steps("start", "idx").alias(C.TS))).select(C.KEY, *C.CALENDAR)
        out = out.unionByName(_min_max_rows(cal, C.CALENDAR, "covariate"))
    return out


PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField("piece", T.LongType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)
# Pieces summed per group at each level of the reduction tree.
REDUCE_FANOUT = 64
# Pieces that one task fits, which takes a few seconds.
PIECES_PER_TASK = 16
INPUT_COLUMNS = C.GAUGES + C.CALENDAR


def _partial_sums(hidden: int, input_len: int, output_len: int, stride: int, piece_steps: int):
    """The normal equations of one piece of a meter's train segment."""

    def calendar(facts: dict) -> dict[str, np.ndarray]:
        first = np.datetime64(facts["start"], "us").astype(np.int64)
        hours = (first + np.arange(facts["lo"], facts["hi"] + 1) * C.STEP_MICROS) // 3_600_000_000
        return {"hour": hours % 24, "weekday": (hours // 24 + 3) % 7}  # 1970 began on a Thursday

    def run(facts: dict, readings: pa.Table) -> pa.Table:
        steps = facts["hi"] - facts["lo"] + 1
        inputs = {g: filled_steps(facts, readings, g) for g in C.GAUGES} | calendar(facts)
        data = np.full((steps, len(inputs)), np.nan)
        for i, (name, values) in enumerate(inputs.items()):
            if values is not None and facts[f"span_{name}"]:
                data[:, i] = (values - facts[f"shift_{name}"]) / facts[f"span_{name}"]
        entity, piece = facts[C.KEY], facts["piece"]
        net = lstm_module.random_cell(zlib.crc32(entity.encode("utf-8")), hidden, len(inputs), input_len, output_len)
        origins = lstm_module.window_origins(facts["n_train"], input_len, output_len, stride, piece * piece_steps, (piece + 1) * piece_steps)
        grams, cross, counts = lstm_module.normal_equations(net, data, facts["lo"], origins)
        values = np.concatenate([grams.ravel(), cross.ravel(), counts])
        return pa.table({C.KEY: [entity], "piece": [piece], "values": [values]})

    return run


def _sum_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums the value arrays of one group in piece order (so results repeat exactly)."""
    pdf = pdf.sort_values("piece")
    total = np.zeros(len(pdf["values"].iloc[0]))
    for v in pdf["values"]:
        total = total + np.asarray(v, dtype=np.float64)
    return pd.DataFrame({C.KEY: [pdf[C.KEY].iloc[0]], "piece": [int(pdf["group"].iloc[0])], "values": [total.tolist()]})


def _solve(hidden: int, input_len: int, output_len: int, ridge: float):
    key = C.KEY
    k = hidden + 1
    g = lstm_module.N_GAUGES

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        entity = pdf[key].iloc[0]
        total = np.zeros(len(pdf["values"].iloc[0]))
        for v in pdf["values"]:
            total = total + np.asarray(v, dtype=np.float64)
        grams = total[: g * k * k].reshape(g, k, k)
        cross = total[g * k * k : g * k * k + g * k * output_len].reshape(g, k, output_len)
        counts = total[-g:]
        net = lstm_module.random_cell(zlib.crc32(entity.encode("utf-8")), hidden, len(INPUT_COLUMNS), input_len, output_len)
        net = lstm_module.solve_head(net, grams, cross, counts, ridge)
        return pd.DataFrame(
            {
                key: [entity],
                "input_len": [net.input_len],
                "output_len": [net.output_len],
                "hidden": [net.hidden],
                "n_inputs": [net.n_inputs],
                "w_input": [net.w_input.ravel().tolist()],
                "w_hidden": [net.w_hidden.ravel().tolist()],
                "bias": [net.bias.ravel().tolist()],
                "w_head": [net.w_head.ravel().tolist()],
                "b_head": [net.b_head.ravel().tolist()],
            }
        )

    return run


def fitted_networks(fleet: Fleet, scalers: DataFrame, hidden: int = 32, input_len: int = C.HORIZON,
                    output_len: int = C.HORIZON, stride: int = 4, ridge: float = 1e-4,
                    piece_steps: int = 4096) -> DataFrame:
    """One network per meter with at least 960 grid rows, fitted on its train segment.

    Inputs are the train rows filled within the train segment, scaled with
    ``scalers`` (target rows), plus hour and weekday scaled with its
    covariate rows.  The fit is distributed inside a meter as well: the
    training windows are split into pieces of ``piece_steps`` origins (each
    piece also gets the ``input_len`` rows before it and the ``output_len``
    rows after it), every piece computes its ridge normal equations, the
    pieces are summed in a two-level tree in a fixed order, and one small
    solve per meter gives the head.  No task holds more than a piece of a
    meter's series.  The number of tasks follows the number of pieces, which
    are counted first.
    """
    long_enough = F.col("n") >= C.MIN_BACKTEST_ROWS
    train = fleet.segments.where((F.col("seg_lo") == 0) & long_enough)
    pieces = train.agg(F.sum(F.floor(F.col("seg_hi") / F.lit(piece_steps)) + 1).alias("pieces")).first()["pieces"] or 0
    for kind, names in (("target", C.GAUGES), ("covariate", C.CALENDAR)):
        part = scalers.where(F.col("kind") == kind)
        aggs = []
        for v in names:
            is_v = F.col("variable") == v
            aggs += [F.max(F.when(is_v, F.col("shift"))).alias(f"shift_{v}"), F.max(F.when(is_v, F.col("span"))).alias(f"span_{v}")]
        train = train.join(part.groupBy(C.KEY).agg(*aggs), C.KEY)
    ship_with_tasks(lstm_module, config_module, sys.modules[__name__])
    partial = on_pieces(
        fleet.segment_readings.where((F.col("seg_lo") == 0) & long_enough), train, _partial_sums(hidden, input_len, output_len, stride, piece_steps),
        PARTIAL_SCHEMA, piece_steps=piece_steps, before=input_len - 1, after=output_len, tasks=int(pieces) // PIECES_PER_TASK + 1,
    )
    grouped = partial.withColumn("group", F.floor(F.col("piece") / F.lit(REDUCE_FANOUT)).cast("bigint"))
    level = grouped.groupBy(C.KEY, "group").applyInPandas(_sum_in_order, PARTIAL_SCHEMA)
    return level.groupBy(C.KEY).applyInPandas(_solve(hidden, input_len, output_len, ridge), NETWORK_SCHEMA)


def publish_models(spark: SparkSession, tables_dir: str, models_dir: str, blocks=None, profile: DataFrame | None = None) -> str:
    """Fits and writes scalers, drift and networks tables into ``models_dir``.

    Each table is written once; a restarted job skips tables already written.
    A folder whose fit has finished is refused, since newer readings would be
    ignored there.  A caller that already has the clock ``profile`` of these
    readings can pass it on.
    """
    fleet = Fleet(spark, tables_dir, blocks)
    done = completed_steps(spark, models_dir)
    if "networks" in done:
        raise ValueError(f"{models_dir} holds finished models; use another folder")
    if profile is None:
        fleet.keep("profile")
    else:
        fleet.profile = profile
    fleet.keep("positions")
    scalers_path = tables.table_path(models_dir, "scalers")
    if "scalers" not in done:
        fitted_scalers(fleet, with_calendar=True).write.mode("overwrite").parquet(scalers_path)
        mark_completed(spark, models_dir, "scalers")
    if "drift" not in done:
        fitted_drift(fleet).select(C.KEY, "anchor", "slope").write.mode("overwrite").parquet(
            tables.table_path(models_dir, "drift")
        )
        mark_completed(spark, models_dir, "drift")
    if "networks" not in done:
        fitted_networks(fleet, spark.read.parquet(scalers_path)).write.mode("overwrite").parquet(
            tables.table_path(models_dir, "networks")
        )
        mark_completed(spark, models_dir, "networks")
    return models_dir


def fit_scalers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter min-max scalers of the three gauges, fitted on train rows only."""
    run = new_run_dir(spark, "fit-scalers")
    path = tables.table_path(run, "scalers")
    fitted_scalers(Fleet(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter energy drift (last train value and slope per step)."""
    run = new_run_dir(spark, "fit-drift")
    path = tables.table_path(run, "drift")
    fitted_drift(Fleet(spark, tables_dir)).select(C.KEY, "anchor", "slope").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast network per meter, fitted on its filled, scaled train segment."""
    run = new_run_dir(spark, "fit-lstm")
    fleet = Fleet(spark, tables_dir)
    fleet.keep("profile", "positions")
    scalers_path = tables.table_path(run, "scalers")
    fitted_scalers(fleet, with_calendar=True).write.mode("overwrite").parquet(scalers_path)
    path = tables.table_path(run, "networks")
    fitted_networks(fleet, spark.read.parquet(scalers_path)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drift_since_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter energy drift since the counter last restarted, with its error on the holdout day.

    A meter swap or a restart in the train segment no longer bends the slope.
    The drift table is written beside the report that is returned.
    """
    fleet = Fleet(spark, tables_dir)
    rows = fleet.observed_split
    restarts = counter_resets(rows.where("segment = 'train'")).groupBy(C.KEY).agg(F.count("*").alias("restarts"), F.max("idx").alias("restart"))
    rows = rows.join(restarts, C.KEY, "left")
    last_run = rows.where((F.col("segment") == "train") & (F.col("idx") >= F.coalesce("restart", F.lit(0))))
    facts = last_run.groupBy(C.KEY).agg(
        F.coalesce(F.max("restarts"), F.lit(0)).alias("restarts"), F.min(F.when(F.col(C.COUNTER).isNotNull(), F.col(C.TS))).alias("run_start"),
        F.max("n").alias("n"),
    )
    lines = facts.join(fitted_lines(last_run), C.KEY)
    day = rows.where((F.col("segment") == "test") & (F.col("step") <= fleet.horizon)).select(C.KEY, "step", F.col(C.COUNTER).alias("actual"))
    errors = mape(day.join(lines, C.KEY).withColumn("predicted", F.col("anchor") + F.col("slope") * F.col("step")), (C.KEY,))
    run = new_run_dir(spark, "drift-since-restart")
    path = os.path.join(run, "report")
    lines.join(errors, C.KEY, "left").select(
        C.KEY, "restarts", "run_start", "anchor", "slope", F.when(F.col("n") >= C.MIN_BACKTEST_ROWS, F.col("mape")).alias("mape")
    ).write.parquet(path)
    report = spark.read.parquet(path)
    report.select(*tables.DRIFT_COLUMNS).write.parquet(tables.table_path(run, "drift"))
    return report


def promote_into(spark: SparkSession, tables_dir: str, out_dir: str, models_dir: str | None = None) -> DataFrame:
    """Refits all models and writes the better ones, meter by meter, to a new folder ``out_dir``; returns the choices.

    The stored models lie in ``models_dir`` (``tables_dir`` if not given).  A
    meter's scalers, drift and network all come from the side that one table of
    choices names, and that table is written before them.  A run that was stopped
    goes on with it, so no meter ever gets a mix; :func:`promoted_models` only
    gives out a folder whose three tables are finished.  Meters that can't be
    scored keep what is stored.
    """
    stored_dir, refit_dir = models_dir or tables_dir, os.path.join(out_dir, "refit")
    done = completed_steps(spark, out_dir)
    choices_path = os.path.join(out_dir, "choices")
    if "choices" not in done:
        fleet = Fleet(spark, tables_dir)
        fleet.keep("profile")
        if "networks" not in completed_steps(spark, refit_dir):
            publish_models(spark, tables_dir, refit_dir, profile=fleet.profile)
        stored, refit = (
            holdout_wape(spark, tables_dir, models, fleet.profile).withColumnRenamed("wape_activepower", name)
            for name, models in (("stored_wape", stored_dir), ("refit_wape", refit_dir))
        )
        scored = fleet.profile.where(F.col("n") >= C.MIN_BACKTEST_ROWS).select(C.KEY)
        scored = scored.join(stored, C.KEY, "left").join(refit, C.KEY, "left")
        better = F.col("refit_wape").isNotNull() & (F.col("stored_wape").isNull() | (F.col("refit_wape") < F.col("stored_wape")))
        scored.withColumn("choice", F.when(better, "refit").otherwise("stored")).write.mode("overwrite").parquet(choices_path)
        mark_completed(spark, out_dir, "choices")
    choices = spark.read.parquet(choices_path)
    refitted = choices.where("choice = 'refit'").select(C.KEY)
    for name, columns in (("scalers", tables.SCALER_COLUMNS), ("drift", tables.DRIFT_COLUMNS), ("networks", tables.NETWORK_COLUMNS)):
        if name not in done:
            old, new = (tables.read_table(spark, folder, name).select(*columns) for folder in (stored_dir, refit_dir))
            chosen = old.join(refitted, C.KEY, "left_anti").unionByName(new.join(refitted, C.KEY, "left_semi"))
            chosen.write.mode("overwrite").parquet(tables.table_path(out_dir, name))
            mark_completed(spark, out_dir, name)
    return choices


def promoted_models(spark: SparkSession, out_dir: str) -> str:
    """``out_dir`` if a promotion has finished there, to be used as a ``models_dir``."""
    if not {"scalers", "drift", "networks"} <= completed_steps(spark, out_dir):
        raise ValueError(f"the models in {out_dir} aren't finished; run the promotion again with this folder")
    return out_dir


def promote_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refits every meter's models and publishes them where they beat the stored ones on the holdout day."""
    return promote_into(spark, tables_dir, new_run_dir(spark, "promoted-models"))


def train_fleet_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refits and publishes scalers, drift and networks; returns what was published per meter."""
    from gridcast.operators.models import model_bundle

    models_dir = publish_models(spark, tables_dir, new_run_dir(spark, "models"))
    return model_bundle(
        tables.read_scalers(spark, models_dir), tables.read_networks(spark, models_dir), tables.read_drift(spark, models_dir)
    ).drop("calendar_rows")


def refit_and_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refits every meter's models on its train segment, then scores the fleet backtest with them."""
    from gridcast.plans.fleet_run import read_scorecard, run_fleet

    run = new_run_dir(spark, "refit-backtest")
    readings = Fleet(spark, tables_dir)
    readings.keep("profile")
    models_dir = publish_models(spark, tables_dir, os.path.join(run, "models"), profile=readings.profile)
    return read_scorecard(spark, run_fleet(spark, tables_dir, C.MODE_BACKTEST, os.path.join(run, "fleet"), models_dir=models_dir, profile=readings.profile))
