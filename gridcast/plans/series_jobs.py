"""Jobs over the readings feed and the regular grid.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame; nothing is collected.  Parameters keep the defaults of the
forecasting application (10-minute step, 144-step horizon, 15 percent
holdout, seven days of context).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import every_part, part_of
from gridcast.operators import features, grid, readings
from gridcast.plans.fleet import Fleet
from gridcast.sources import tables

GRID_COLUMNS = (C.KEY, C.TS) + C.MEASURES + ("idx",)


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings feed bound by column name, NaN measures read as NULL."""
    return tables.scan_readings(spark, tables.table_path(tables_dir, "readings"))


def select_entities(spark: SparkSession, tables_dir: str, blocks: Sequence[str] | None = None) -> DataFrame:
    """Readings of the meters named by short building names (exact match).

    Without ``blocks``, every building with a stored scaler is selected (a
    semi-join on meter id and part of its rows).  A caller's list becomes an ``IN`` filter that
    reaches the Parquet scan.
    """
    clean = scan_readings(spark, tables_dir)
    if blocks is None:
        ids = (
            tables.read_scalers(spark, tables_dir)
            .where(F.col(C.KEY).startswith(C.ENTITY_PREFIX))
            .select(C.KEY)
            .distinct()
            .select(C.KEY, every_part().alias("part"))
        )
        return clean.withColumn("part", part_of()).join(ids, [C.KEY, "part"], "left_semi").drop("part")
    ids = sorted({C.ENTITY_PREFIX + b for b in blocks})
    return clean.where(F.col(C.KEY).isin(ids))


def measures_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings in long form: one row per meter, timestamp and measure."""
    return readings.measures_long(Fleet(spark, tables_dir).distinct)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-deliveries collapsed to one row with the earliest arrival time."""
    return Fleet(spark, tables_dir).distinct.select(*C.READING_COLUMNS)


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading of a meter timestamp that has two or more."""
    return readings.conflicting_readings(Fleet(spark, tables_dir).distinct)


def off_grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings off their meter's own 10-minute clock, with the offset."""
    return readings.off_grid_readings(Fleet(spark, tables_dir).clean)


def readings_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter data-quality profile of the raw feed."""
    return readings.readings_quality(Fleet(spark, tables_dir).raw)


def regularize_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each regular meter on its own 10-minute grid, empty steps inserted."""
    return Fleet(spark, tables_dir).grid.select(*GRID_COLUMNS)


def order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed readings of regular meters with grid position and time rank."""
    # Only observed steps are ranked, so the readings' positions suffice.
    return grid.order_series(Fleet(spark, tables_dir).positions)


def series_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, start, end and forecast start of each regular series."""
    return grid.series_extent(Fleet(spark, tables_dir).profile)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows marked train or test by the chronological 15 percent holdout."""
    return Fleet(spark, tables_dir).split.select(*GRID_COLUMNS, "segment", "step")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter split sizes, boundary times and whether a backtest fits."""
    return grid.split_summary(Fleet(spark, tables_dir).profile)


def future_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 144 timestamps after each regular meter's last grid step."""
    return grid.future_index(Fleet(spark, tables_dir).profile)


def gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing 10-minute steps per regular meter."""
    # Gaps lie between observed steps; the empty steps are never generated.
    return grid.gap_runs(Fleet(spark, tables_dir).positions)


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps where a regular meter's energy counter falls (meter swap or restart)."""
    return grid.counter_resets(Fleet(spark, tables_dir).positions)


def _fleet_to_fill(spark: SparkSession, tables_dir: str) -> Fleet:
    """Filling passes over the positions twice: for the observations around each piece and for the pieces."""
    fleet = Fleet(spark, tables_dir)
    fleet.keep("profile", "positions")
    return fleet


def interpolate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge gaps filled over each meter's whole grid (next-day forecast input)."""
    return _fleet_to_fill(spark, tables_dir).filled_history.select(C.KEY, C.TS, "idx", *C.GAUGES)


def interpolate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge gaps filled separately inside the train and the test segment."""
    return _fleet_to_fill(spark, tables_dir).filled_split.select(C.KEY, C.TS, "idx", "segment", *C.GAUGES)


def context_tail(spark: SparkSession, tables_dir: str, mode: str = C.MODE_FUTURE,
                 context_steps: int = C.CONTEXT_STEPS) -> DataFrame:
    """The last seven days of raw grid rows before a forecast, in long form."""
    return context_rows(Fleet(spark, tables_dir), mode, context_steps)


def context_rows(fleet: Fleet, mode: str, context_steps: int = C.CONTEXT_STEPS) -> DataFrame:
    s = fleet.context_source(mode, context_steps)
    return readings.measures_long(s.select(C.KEY, C.TS, *C.MEASURES))


def horizon_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 144 test steps per meter: filled gauges and the raw counter."""
    return Fleet(spark, tables_dir).horizon_head


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day and Monday-based weekday of every grid timestamp."""
    return features.calendar_features(Fleet(spark, tables_dir).grid.select(C.KEY, C.TS))


def scale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled history scaled with each meter's stored target scaler."""
    return _scaled_history(spark, tables_dir).select(C.KEY, C.TS, "idx", *C.GAUGES)


def _scaled_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled history with the scaler on each row, so that all steps of a meter never meet in a join."""
    return features.scale_gauges(_fleet_to_fill(spark, tables_dir).filled_history_with_scalers)


def unscale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled history mapped back to original units with the same scaler."""
    return features.unscale_gauges(_scaled_history(spark, tables_dir)).select(C.KEY, C.TS, *C.GAUGES)


def attach_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows paired with the meter's stored scaler and drift parameters."""
    f = Fleet(spark, tables_dir)
    g = f.grid.select(C.KEY, C.TS, "idx")
    return g.join(f.targets, C.KEY).join(f.drift, C.KEY).select(
        C.KEY, C.TS, "idx", *[f"{p}_{x}" for x in C.GAUGES for p in ("shift", "span")], "anchor", "slope"
    )


def attach_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with scaled calendar inputs for meters whose model uses them."""
    f = Fleet(spark, tables_dir)
    return features.attach_covariates(f.grid.select(C.KEY, C.TS), f.covariates)


def extend_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled calendar inputs over the grid plus the 144 future steps."""
    f = Fleet(spark, tables_dir)
    return features.extend_covariates(f.grid.select(C.KEY, C.TS), f.profile, f.covariates)
