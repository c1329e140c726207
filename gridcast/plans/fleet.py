"""The shared plan of a fleet job: tables in, derived DataFrames out.

:class:`Fleet` declares, lazily, every intermediate a job may need -- clean
readings, distinct readings, the clock profile, the regular grid, the
holdout split, filled series, model parameters and meter status -- so each
job is a short composition of these.  Nothing is computed until an action;
Spark reuses identical exchanges between branches of one plan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.operators import features, grid, models, pieces, ranges, readings
from gridcast.operators import forecast as fc
from gridcast.session import new_run_dir
from gridcast.sources import tables


class Fleet:
    """Lazily derived DataFrames over one folder of Parquet tables.

    ``blocks`` optionally limits the readings to the named buildings (short
    names, matched exactly after adding the meter id prefix).  ``models_dir``
    holds the scalers, drift and networks tables when they are not next to
    the readings (for example freshly fitted ones).  ``readings_path`` names
    another Parquet readings table to use instead of the folder's.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, blocks: Sequence[str] | None = None,
                 test_fraction: float = C.TEST_FRACTION, horizon: int = C.HORIZON,
                 models_dir: str | None = None, readings_path: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.models_dir = models_dir or tables_dir
        self.readings_path = readings_path or tables.table_path(tables_dir, "readings")
        self.blocks = None if blocks is None else sorted(set(blocks))
        self.test_fraction = test_fraction
        self.horizon = horizon

    # -- sources ---------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        """Readings as stored (NaN kept), limited to the selected meters."""
        df = self.spark.read.parquet(self.readings_path).select(*C.READING_COLUMNS)
        if self.blocks is not None:
            ids = [C.ENTITY_PREFIX + b for b in self.blocks]
            df = df.where(F.col(C.KEY).isin(ids))
        return df

    @cached_property
    def clean(self) -> DataFrame:
        return tables.clean_readings(self.raw)

    @cached_property
    def scalers(self) -> DataFrame:
        return tables.read_scalers(self.spark, self.models_dir)

    @cached_property
    def drift(self) -> DataFrame:
        return tables.read_drift(self.spark, self.models_dir)

    @cached_property
    def networks(self) -> DataFrame:
        return tables.read_networks(self.spark, self.models_dir)

    @cached_property
    def notes(self) -> DataFrame:
        return tables.read_notes(self.spark, self.tables_dir)

    @cached_property
    def reading_ids(self) -> DataFrame:
        return self.raw.select(C.KEY).distinct()

    # -- readings --------------------------------------------------------
    @cached_property
    def distinct(self) -> DataFrame:
        return readings.distinct_readings(self.clean)

    @cached_property
    def profile(self) -> DataFrame:
        return readings.clock_profile(self.distinct)

    @cached_property
    def regular_ids(self) -> DataFrame:
        return self.profile.where(F.col("regular")).select(C.KEY)

    @cached_property
    def grid(self) -> DataFrame:
        return grid.regular_grid(self.distinct, self.profile)

    @cached_property
    def positions(self) -> DataFrame:
        """Readings of regular meters with their grid position."""
        return grid.observed_positions(self.distinct, self.profile)

    def keep(self, *names: str) -> None:
        """Writes the named DataFrames and reads them from there on, for jobs that pass over them repeatedly."""
        run = new_run_dir(self.spark, "kept")
        for name in names:
            path = os.path.join(run, name)
            getattr(self, name).write.parquet(path)
            setattr(self, name, self.spark.read.parquet(path))

    def history_bounds(self, mode: str, lengths: DataFrame, meters: DataFrame | None = None) -> DataFrame:
        """The last ``length`` history steps per meter (entity_id, length) as a range.

        History is the train segment in a backtest and the whole grid
        otherwise; the range's segment is that history.
        """
        p = self.profile.where(F.col("regular")).select(C.KEY, "start", "n")
        if meters is not None:
            p = p.join(meters, C.KEY, "left_semi")
        n_train = (F.col("n") - F.floor(F.lit(float(self.test_fraction)) * F.col("n"))).cast("bigint")
        p = p.withColumn("n_train", n_train)
        end = F.col("n_train") if mode == C.MODE_BACKTEST else F.col("n")
        b = p.join(lengths, C.KEY).select(
            C.KEY, "start", "n", "n_train",
            F.greatest(F.lit(0).cast("bigint"), end - F.col("length")).alias("lo"),
            (end - 1).cast("bigint").alias("hi"),
            F.lit(0).cast("bigint").alias("seg_lo"),
            (end - 1).cast("bigint").alias("seg_hi"),
        )
        return b.where(F.col("hi") >= F.col("lo"))

    def test_bounds(self, meters: DataFrame | None = None) -> DataFrame:
        """The first ``horizon`` test steps per meter as a range inside the test segment."""
        p = self.profile.where(F.col("regular")).select(C.KEY, "start", "n")
        if meters is not None:
            p = p.join(meters, C.KEY, "left_semi")
        n_test = F.floor(F.lit(float(self.test_fraction)) * F.col("n")).cast("bigint")
        p = p.withColumn("n_train", (F.col("n") - n_test).cast("bigint"))
        b = p.select(
            C.KEY, "start", "n", "n_train",
            F.col("n_train").alias("lo"),
            (F.col("n_train") + F.least(F.lit(self.horizon).cast("bigint"), n_test) - 1).alias("hi"),
            F.col("n_train").alias("seg_lo"),
            (F.col("n") - 1).cast("bigint").alias("seg_hi"),
        )
        return b.where(F.col("hi") >= F.col("lo"))

    def filled_range(self, bounds: DataFrame) -> DataFrame:
        return ranges.range_rows(self.clean, bounds)

    @cached_property
    def split(self) -> DataFrame:
        return grid.holdout_split(self.grid, self.test_fraction)

    @cached_property
    def observed_split(self) -> DataFrame:
        """The observed rows of :attr:`split`, without generating the grid."""
        return grid.holdout_split(self.positions, self.test_fraction)

    @cached_property
    def segments(self) -> DataFrame:
        """The train and the test segment of each regular meter as grid steps seg_lo..seg_hi."""
        n_train = grid.split_columns(test_fraction=self.test_fraction)[1]
        meters = self.profile.where(F.col("regular")).select(C.KEY, "start", "n", n_train.alias("n_train"))
        train = meters.select("*", F.lit(0).cast("bigint").alias("seg_lo"), (F.col("n_train") - 1).alias("seg_hi"))
        test = meters.select("*", F.col("n_train").alias("seg_lo"), (F.col("n") - 1).alias("seg_hi"))
        return train.unionByName(test).where("seg_lo <= seg_hi")

    @cached_property
    def filled_history(self) -> DataFrame:
        """Whole grid, gauges filled as one segment (next-day forecast input)."""
        return pieces.filled_series(self.positions.withColumn("seg_lo", F.lit(0).cast("bigint")), self.whole_series)

    @cached_property
    def filled_history_with_scalers(self) -> DataFrame:
        """:attr:`filled_history` of the meters that have a full target scaler, with its columns on each row."""
        observed = self.positions.withColumn("seg_lo", F.lit(0).cast("bigint"))
        return pieces.filled_series(observed, self.whole_series.join(self.targets, C.KEY), carried=features.TARGET_SCALER)

    @cached_property
    def whole_series(self) -> DataFrame:
        """The whole grid of each regular meter as one segment."""
        start = F.lit(0).cast("bigint")
        return self.profile.where(F.col("regular")).select(C.KEY, "start", "n", start.alias("seg_lo"), (F.col("n") - 1).alias("seg_hi"))

    @cached_property
    def filled_split(self) -> DataFrame:
        """Holdout split, gauges filled separately inside train and test."""
        return grid.holdout_split(pieces.filled_series(self.segment_readings, self.segments), self.test_fraction)

    @cached_property
    def segment_readings(self) -> DataFrame:
        """:attr:`positions` with the first grid step of the segment that each lies in."""
        n_train = grid.split_columns(test_fraction=self.test_fraction)[1]
        return self.positions.withColumn("seg_lo", F.when(F.col("idx") < n_train, 0).otherwise(n_train).cast("bigint"))

    # -- models ----------------------------------------------------------
    @cached_property
    def targets(self) -> DataFrame:
        return features.target_scalers(self.scalers)

    @cached_property
    def covariates(self) -> DataFrame:
        return features.covariate_scalers(self.scalers)

    @cached_property
    def bundle(self) -> DataFrame:
        return models.model_bundle(self.scalers, self.networks, self.drift)

    @cached_property
    def status(self) -> DataFrame:
        # Every meter with a readings row has a clock profile row.
        ids = self.profile.select(C.KEY)
        bundle = self.bundle
        if self.blocks is not None:
            sel = self.spark.createDataFrame([(C.ENTITY_PREFIX + b,) for b in self.blocks], f"{C.KEY} string")
            bundle = bundle.join(sel, C.KEY, "left_semi")
        return models.meter_status(ids, self.profile, bundle, self.test_fraction)

    def ok(self, mode: str) -> DataFrame:
        """Meter ids whose forecast in ``mode`` can run."""
        return self.status.where((F.col("mode") == mode) & (F.col("status") == C.STATUS_OK)).select(C.KEY)

    # -- forecasting pieces ---------------------------------------------
    @cached_property
    def last_observed(self) -> DataFrame:
        return fc.last_observed(self.profile)

    def origins(self, mode: str) -> DataFrame:
        if mode == C.MODE_BACKTEST:
            return fc.train_end_origins(self.ok(mode), self.profile, self.test_fraction)
        return fc.grid_end_origins(self.ok(mode), self.profile)

    def history_rows(self, mode: str) -> DataFrame:
        """Filled history rows the network input window reads, for meters ok in ``mode``.

        Only the last ``input_len`` history steps are generated and filled.
        """
        lengths = self.networks.select(C.KEY, F.col("input_len").cast("bigint").alias("length"))
        return self.filled_range(self.history_bounds(mode, lengths, self.ok(mode)))

    def history(self, mode: str) -> DataFrame:
        """Filled, scaled history with calendar inputs of the meters ok in ``mode``.

        Backtest: train rows filled on their own; future: the whole grid.
        """
        h = self.history_rows(mode).select(C.KEY, C.TS, "idx", "n", *C.GAUGES)
        h = features.scale_gauges(h, self.targets)
        return features.attach_covariates(h, self.covariates)

    def input_window(self, mode: str) -> DataFrame:
        """The last ``input_len`` history rows per meter, pos 1 being the oldest."""
        h = self.history(mode)
        nets = self.networks.select(C.KEY, "input_len")
        n_hist = F.col("n") - F.floor(F.lit(float(self.test_fraction)) * F.col("n")) if mode == C.MODE_BACKTEST else F.col("n")
        first = n_hist - F.col("input_len")
        j = h.join(nets, C.KEY).where(F.col("idx") >= first)
        return j.select(
            C.KEY,
            (F.col("idx") - first + 1).cast("int").alias("pos"),
            C.TS,
            *C.GAUGES,
            "hour_scaled",
            "weekday_scaled",
        )

    def future_calendar(self, mode: str) -> DataFrame:
        """Scaled calendar inputs of the forecast steps after the origin."""
        o = self.origins(mode).join(self.covariates.select(C.KEY), C.KEY, "left_semi")
        steps = features.future_steps(o, self.horizon, end_col="origin")
        return features.attach_covariates(steps, self.covariates).select(C.KEY, "step", C.TS, "hour_scaled", "weekday_scaled")

    def gauge_forecast(self, mode: str) -> DataFrame:
        """entity_id, variable, step, timestamp, scaled, value for ok meters."""
        win = self.input_window(mode)
        scaled = fc.network_forecast(win, self.networks, self.future_calendar(mode), self.horizon)
        valued = fc.unscale_long(scaled, self.targets)
        steps = features.future_steps(self.origins(mode), self.horizon, end_col="origin")
        return valued.join(steps, [C.KEY, "step"]).select(C.KEY, "variable", "step", C.TS, "scaled", "value")

    @cached_property
    def drift_stored(self) -> DataFrame:
        o = self.origins(C.MODE_BACKTEST).join(self.drift, C.KEY)
        return fc.drift_forecast(o, "anchor", "slope", self.horizon)

    @cached_property
    def drift_latest(self) -> DataFrame:
        o = (
            self.origins(C.MODE_FUTURE)
            .join(self.drift.select(C.KEY, "slope"), C.KEY)
            .join(self.last_observed.select(C.KEY, F.col("value").alias("last")), C.KEY)
        )
        return fc.drift_forecast(o, "last", "slope", self.horizon)

    @cached_property
    def horizon_head(self) -> DataFrame:
        """First ``horizon`` test steps: gauges filled within test, counter raw.

        The test segment is filled as a whole (a value past the horizon can
        anchor a gap inside it) but only the first steps are generated.
        """
        t = self.filled_range(self.test_bounds())
        return t.select(C.KEY, (F.col("idx") - F.col("n_train") + 1).cast("int").alias("step"), C.TS, *C.MEASURES)

    def context_source(self, mode: str, context_steps: int) -> DataFrame:
        """Raw grid rows (gaps NULL) of the last ``context_steps`` history steps."""
        lengths = self.profile.where(F.col("regular")).select(C.KEY, F.lit(context_steps).cast("bigint").alias("length"))
        rows = self.filled_range(self.history_bounds(mode, lengths))
        return rows.select(C.KEY, C.TS, "idx", *[F.col(f"raw_{g}").alias(g) for g in C.GAUGES], C.COUNTER)
