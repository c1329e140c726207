"""Calendar features and the stored per-meter scaling of gauges and covariates.

Scalers are stored as rows (meter, kind, variable, shift, span) and are only
applied, never refitted.  They are turned into one wide row per meter before
being joined to the grid, so each grid row meets exactly one parameter row
and the join is a plain equi-join on ``entity_id`` that adaptive execution
can broadcast when the parameter table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps, scaled, unscaled, weekday_monday0


# Columns of a meter's target scaler.
TARGET_SCALER = tuple(f"{p}_{g}" for g in C.GAUGES for p in ("shift", "span"))


def calendar_features(df: DataFrame, ts: str = C.TS) -> DataFrame:
    """Adds hour (0-23) and weekday (Monday 0) of the wall-clock timestamp."""
    return df.withColumn("hour", F.hour(F.col(ts)).cast("int")).withColumn("weekday", weekday_monday0(ts))


def target_scalers(scalers: DataFrame) -> DataFrame:
    """One row per meter with all three target gauge rows: shift_<g>, span_<g>."""
    t = scalers.where(F.col("kind") == "target").where(F.col("variable").isin(*C.GAUGES))
    aggs = []
    for g in C.GAUGES:
        is_g = F.col("variable") == g
        aggs += [F.max(F.when(is_g, F.col("shift"))).alias(f"shift_{g}"), F.max(F.when(is_g, F.col("span"))).alias(f"span_{g}")]
    wide = t.groupBy(C.KEY).agg(F.countDistinct("variable").alias("_targets"), *aggs)
    return wide.where(F.col("_targets") == len(C.GAUGES)).drop("_targets")


def covariate_scalers(scalers: DataFrame) -> DataFrame:
    """One row per meter with any covariate row: shift/span of hour and weekday."""
    cv = scalers.where(F.col("kind") == "covariate")
    aggs = []
    for v in C.CALENDAR:
        is_v = F.col("variable") == v
        aggs += [F.max(F.when(is_v, F.col("shift"))).alias(f"shift_{v}"), F.max(F.when(is_v, F.col("span"))).alias(f"span_{v}")]
    aggs.append(F.countDistinct(F.when(F.col("variable").isin(*C.CALENDAR), F.col("variable"))).alias("calendar_rows"))
    return cv.groupBy(C.KEY).agg(*aggs)


def scale_gauges(df: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Each gauge x becomes (x - shift) / span; meters without a full scaler drop out.

    Without ``targets``, the rows have their scaler's columns already and keep them.
    """
    j = df if targets is None else df.join(targets, C.KEY)
    j = j.withColumns({g: scaled(g, f"shift_{g}", f"span_{g}") for g in C.GAUGES})
    return j if targets is None else j.drop(*TARGET_SCALER)


def unscale_gauges(df: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Each scaled gauge y becomes y * span + shift with the same stored scaler, given as for :func:`scale_gauges`."""
    j = df if targets is None else df.join(targets, C.KEY)
    j = j.withColumns({g: unscaled(g, f"shift_{g}", f"span_{g}") for g in C.GAUGES})
    return j if targets is None else j.drop(*TARGET_SCALER)


def attach_covariates(grid: DataFrame, covariates: DataFrame, ts: str = C.TS) -> DataFrame:
    """Adds uses_covariates, hour_scaled and weekday_scaled to every grid row.

    Meters without covariate scaler rows are kept, flagged false, with NULL
    calendar inputs.
    """
    j = grid.join(covariates, C.KEY, "left")
    uses = F.col("calendar_rows").isNotNull()
    j = calendar_features(j, ts)
    return j.select(
        *grid.columns,
        uses.alias("uses_covariates"),
        F.when(uses, scaled(F.col("hour").cast("double"), "shift_hour", "span_hour")).alias("hour_scaled"),
        F.when(uses, scaled(F.col("weekday").cast("double"), "shift_weekday", "span_weekday")).alias("weekday_scaled"),
    )


def future_steps(ends: DataFrame, horizon: int = C.HORIZON, step_minutes: int = C.STEP_MINUTES,
                 end_col: str = "end") -> DataFrame:
    """``horizon`` rows per meter after ``end_col``: entity_id, step, timestamp."""
    return ends.select(C.KEY, end_col, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        C.KEY, F.col("step").cast("int").alias("step"), add_steps(F.col(end_col), F.col("step"), step_minutes).alias(C.TS)
    )


def extend_covariates(grid: DataFrame, profile: DataFrame, covariates: DataFrame,
                      horizon: int = C.HORIZON, step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """Scaled calendar inputs over the grid plus the ``horizon`` future steps.

    Only meters with covariate rows.  ``future`` marks the appended steps.
    """
    cov_ids = covariates.select(C.KEY)
    past = attach_covariates(grid.select(C.KEY, C.TS).join(cov_ids, C.KEY, "left_semi"), covariates).select(
        C.KEY, C.TS, F.lit(False).alias("future"), "hour_scaled", "weekday_scaled"
    )
    ends = profile.where(F.col("regular")).select(C.KEY, "end").join(cov_ids, C.KEY, "left_semi")
    fut = attach_covariates(future_steps(ends, horizon, step_minutes).select(C.KEY, C.TS), covariates).select(
        C.KEY, C.TS, F.lit(True).alias("future"), "hour_scaled", "weekday_scaled"
    )
    return past.unionByName(fut)
