"""One row of facts per meter, written once and joined where a forecast needs them.

Status, clock profile and latest counter value each take a pass over all
readings.  A forecast uses them at every step, so they are written first and
read back as a small table.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.plans.fleet import Fleet
from gridcast.session import new_run_dir


def meters_table(fleet: Fleet, mode: str) -> DataFrame:
    """One row per meter: its status in ``mode``, grid facts, latest counter value and caveat."""
    st = fleet.status.where(F.col("mode") == mode).select(C.KEY, "block", "status", "grid_rows")
    prof = fleet.profile.select(C.KEY, "regular", "start", "end", "n", "first_us")
    cov = fleet.covariates.select(C.KEY, F.lit(True).alias("_cov"))
    last = fleet.last_observed.select(C.KEY, F.col("value").alias("last_counter"))
    j = st.join(prof, C.KEY, "left").join(cov, C.KEY, "left").join(last, C.KEY, "left")
    if mode == C.MODE_BACKTEST:
        j = j.join(fleet.notes, "block", "left")
    else:
        j = j.withColumn("note", F.lit(None).cast("string"))
    return j.select(
        C.KEY, "block", "status", "grid_rows",
        F.coalesce(F.col("regular"), F.lit(False)).alias("regular"),
        "start", "end", "n", "first_us",
        F.col("_cov").isNotNull().alias("uses_covariates"),
        "last_counter", "note",
    )


class MetersFleet(Fleet):
    """A :class:`Fleet` whose status and profile come from a written table of facts.

    Only meters that are ok in its mode keep a profile row, so the
    grid and its filling are built for those meters alone.
    """

    def __init__(self, base: Fleet, meters: DataFrame, mode: str):
        super().__init__(base.spark, base.tables_dir, base.blocks, base.test_fraction, base.horizon, base.models_dir, base.readings_path)
        self._meters = meters
        self._mode = mode

    @cached_property
    def status(self) -> DataFrame:
        return self._meters.select(F.lit(self._mode).alias("mode"), C.KEY, "block", "status", "grid_rows")

    @cached_property
    def profile(self) -> DataFrame:
        return self._meters.where(F.col("status") == C.STATUS_OK).select(
            C.KEY, "start", "end", "n", "first_us", "regular"
        )


def fleet_with_facts(spark: SparkSession, tables_dir: str, mode: str, models_dir: str | None = None,
                     profile: DataFrame | None = None) -> MetersFleet:
    """A fleet ready to forecast in ``mode``, with its meter facts written to a new folder.

    A caller that already has the readings' clock ``profile`` can pass it on.
    """
    fleet = Fleet(spark, tables_dir, models_dir=models_dir)
    if profile is not None:
        fleet.profile = profile
    path = os.path.join(new_run_dir(spark, "meter-facts"), "meters")
    meters_table(fleet, mode).write.parquet(path)
    return MetersFleet(fleet, spark.read.parquet(path), mode)
