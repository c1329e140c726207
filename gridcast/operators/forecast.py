"""Forecast operators: energy drift, last observed counter and network rollout.

The energy counter is extrapolated with built-in expressions.  The gauge
network is the one place where Python runs on the executors: each meter's
bounded input window (``input_len`` rows, a model parameter) is packed into
one row next to its network weights, and ``mapInPandas`` runs the NumPy
rollout over Arrow batches of meters.  No meter's full history ever leaves
the JVM, and no group larger than the network's input window is collected.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config as C
from gridcast.functions.columns import add_steps, epoch_micros, unscaled
from gridcast.functions import lstm as lstm_module
from gridcast.functions.lstm import N_GAUGES, Network, rollout_many
from gridcast.functions.shipping import ship_with_tasks


def last_observed(profile: DataFrame, step_micros: int = C.STEP_MICROS) -> DataFrame:
    """Latest non-NULL counter value per regular meter, its time and the steps after it.

    Read off the clock profile, which already carries each meter's latest
    counter reading: a regular meter's readings are exactly its observed
    grid steps, so neither the grid nor a join back to readings is needed.
    """
    p = profile.where(F.col("regular"))
    has = F.col("last_counter_us").isNotNull()
    steps = F.floor((F.col("last_counter_us") - F.col("first_us")) / F.lit(step_micros))
    ts = F.when(has, add_steps(F.col("start"), steps))
    after = F.floor((F.col("last_us") - F.col("last_counter_us")) / F.lit(step_micros)).cast("bigint")
    return p.select(
        C.KEY,
        ts.alias(C.TS),
        F.when(has, F.col("last_counter")).alias("value"),
        F.when(has, after).alias("steps_after"),
    )


def drift_forecast(origins: DataFrame, anchor: str, slope: str, horizon: int = C.HORIZON,
                   step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """``anchor + slope * step`` at ``origin + step`` steps, step 1..horizon.

    ``origins`` has entity_id, origin (timestamp of step 0) and the two
    parameter columns.  Output: entity_id, step, timestamp, value.
    """
    steps = origins.select(
        C.KEY, "origin", F.col(anchor).alias("_a"), F.col(slope).alias("_s"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    return steps.select(
        C.KEY,
        F.col("step").cast("int").alias("step"),
        add_steps(F.col("origin"), F.col("step"), step_minutes).alias(C.TS),
        (F.col("_a") + F.col("_s") * F.col("step")).alias("value"),
    )


def train_end_origins(ok_meters: DataFrame, profile: DataFrame, test_fraction: float = C.TEST_FRACTION,
                      step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """Per meter: origin = timestamp of the last train row (test step 0)."""
    p = profile.select(C.KEY, "start", "n").join(ok_meters.select(C.KEY), C.KEY, "left_semi")
    n_train = F.col("n") - F.floor(F.lit(float(test_fraction)) * F.col("n"))
    return p.select(C.KEY, add_steps(F.col("start"), n_train - 1, step_minutes).alias("origin"),
                    n_train.cast("bigint").alias("n_train"), "n")


def grid_end_origins(ok_meters: DataFrame, profile: DataFrame) -> DataFrame:
    """Per meter: origin = last grid timestamp."""
    p = profile.select(C.KEY, "end", "n").join(ok_meters.select(C.KEY), C.KEY, "left_semi")
    return p.select(C.KEY, F.col("end").alias("origin"), "n")


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField("origin", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("g0", T.DoubleType()),
        T.StructField("g1", T.DoubleType()),
        T.StructField("g2", T.DoubleType()),
    ]
)


# Inputs of one step, in the networks' order.
STEP_INPUTS = (*C.GAUGES, "hour_scaled", "weekday_scaled")
CALENDAR_INPUTS = STEP_INPUTS[N_GAUGES:]
# Meters whose weights are stacked at once.
STACKED_METERS = 256


def _flat_rows(order: str, columns: Sequence[str]) -> Column:
    """The group's rows in ``order`` as one flat array, row after row."""
    rows = F.sort_array(F.collect_list(F.struct(order, *columns)))
    return F.flatten(F.transform(rows, lambda r: F.array(*[r[c] for c in columns])))


def _matrix(values, width: int) -> np.ndarray:
    """A flat array as rows of ``width`` values; NULL becomes NaN."""
    return np.asarray(values, dtype=np.float64).reshape(-1, width)


def _forecast_batches(horizon: int):
    """Runs all meters of a batch whose networks have the same shape together."""

    def run(batches):
        for pdf in batches:
            alike: dict[tuple, list] = {}
            for row in pdf.to_dict("records"):
                net = Network.from_row(row)
                history = _matrix(row["window"], len(STEP_INPUTS))[:, : net.n_inputs]
                calendar = np.full((horizon, len(CALENDAR_INPUTS)), np.nan)
                if row["future_calendar"] is not None:
                    calendar = _matrix(row["future_calendar"], len(CALENDAR_INPUTS))
                alike.setdefault((net.shape, len(history)), []).append((row[C.KEY], row["origin"], net, history, calendar))
            for meters in alike.values():
                for first in range(0, len(meters), STACKED_METERS):
                    keys, origins, nets, histories, calendars = zip(*meters[first : first + STACKED_METERS])
                    values = rollout_many(list(nets), np.stack(histories), np.stack(calendars), horizon).reshape(-1, N_GAUGES)
                    values = np.where(np.isfinite(values), values, np.nan)
                    yield pd.DataFrame(
                        {C.KEY: np.repeat(np.array(keys, dtype=object), horizon),
                         "origin": np.repeat(np.array(origins, dtype=np.int32), horizon),
                         "step": np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(keys)),
                         "g0": values[:, 0], "g1": values[:, 1], "g2": values[:, 2]}
                    )

    return run


def network_forecast(
    inputs: DataFrame,
    networks: DataFrame,
    future_calendar: DataFrame | None,
    horizon: int = C.HORIZON,
) -> DataFrame:
    """Scaled gauge forecasts: entity_id, variable, step, scaled.

    ``inputs``: entity_id, pos (1 = oldest), three scaled gauges,
    hour_scaled, weekday_scaled -- the last ``input_len`` history rows.
    ``future_calendar``: entity_id, step, hour_scaled, weekday_scaled for the
    ``horizon`` steps after the origin (only read for five-input networks).
    Where a meter is forecast from several origins, both also have ``origin``
    (int), and so has the result.
    """
    by = [C.KEY, "origin"]
    several = "origin" in inputs.columns
    inputs, future_calendar = (df if several or df is None else df.withColumn("origin", F.lit(1)) for df in (inputs, future_calendar))
    packed = inputs.groupBy(*by).agg(_flat_rows("pos", STEP_INPUTS).alias("window"))
    if future_calendar is None:
        packed = packed.withColumn("future_calendar", F.lit(None).cast("array<double>"))
    else:
        calendar = future_calendar.groupBy(*by).agg(_flat_rows("step", CALENDAR_INPUTS).alias("future_calendar"))
        packed = packed.join(calendar, by, "left")
    # Weights are far larger than windows and the same for all origins of a meter, so they come last and are moved once.
    packed = packed.join(networks, C.KEY)
    ship_with_tasks(lstm_module, sys.modules[__name__])
    out = packed.mapInPandas(_forecast_batches(horizon), FORECAST_SCHEMA)
    longf = out.unpivot([*by, "step"], ["g0", "g1", "g2"], "g", "scaled")
    names = F.create_map(*[x for i, g in enumerate(C.GAUGES) for x in (F.lit(f"g{i}"), F.lit(g))])
    keys = by if several else [C.KEY]
    return longf.select(*keys, names[F.col("g")].alias("variable"), "step", F.nanvl("scaled", F.lit(None).cast("double")).alias("scaled"))


def unscale_long(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """value = scaled * span + shift with the meter's target scaler of that gauge."""
    t = targets.select(
        C.KEY,
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("variable"), F.col(f"shift_{g}").alias("shift"), F.col(f"span_{g}").alias("span")) for g in C.GAUGES])
        ).alias("p"),
    ).select(C.KEY, "p.variable", "p.shift", "p.span")
    j = forecast.join(t, [C.KEY, "variable"])
    return j.withColumn("value", unscaled("scaled", "shift", "span")).drop("shift", "span")
