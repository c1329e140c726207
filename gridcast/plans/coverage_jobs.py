"""Fleet coverage reports over the raw feed: days, 10-minute slots, lateness.

All of them are two-level aggregations: the first level groups by a key
that includes the timestamp (so a hot meter id spreads over many groups and
partial aggregation shrinks it map-side), the second level rolls up the
already-small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import epoch_micros
from gridcast.plans.fleet import Fleet

# log2 of the sketch size: 2^14 registers, about 0.8 percent relative error,
# and exact counting while a day holds only a few hundred meters.
SKETCH_LG_K = 14


def daily_coverage_of(clean: DataFrame) -> DataFrame:
    """Per meter and day: distinct timestamps and those with active power."""
    per_ts = clean.groupBy(C.KEY, C.TS).agg(F.max(F.col("activepower").isNotNull().cast("int")).alias("p"))
    return per_ts.groupBy(C.KEY, F.to_date(C.TS).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("timestamps"),
        F.sum("p").cast("bigint").alias("with_power"),
    )


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings each meter delivered per calendar day, and with power."""
    return daily_coverage_of(Fleet(spark, tables_dir).clean)


def fleet_reporting_counts(spark: SparkSession, tables_dir: str, period_start: str = C.PERIOD_START,
                           period_end: str = C.PERIOD_END, step_micros: int = C.STEP_MICROS) -> DataFrame:
    """Reporting meters and rows per 10-minute slot of the study period, empty slots as 0."""
    start = F.lit(period_start).cast("timestamp_ntz")
    end = F.lit(period_end).cast("timestamp_ntz")
    raw = Fleet(spark, tables_dir).raw.select(C.KEY, C.TS).where((F.col(C.TS) >= start) & (F.col(C.TS) < end))
    slot = F.floor((epoch_micros(C.TS) - epoch_micros(start)) / F.lit(step_micros)).cast("bigint")
    per_meter = raw.groupBy(slot.alias("slot_idx"), C.KEY).agg(F.count(F.lit(1)).alias("r"))
    per_slot = per_meter.groupBy("slot_idx").agg(
        F.count(F.lit(1)).cast("bigint").alias("meters"), F.sum("r").cast("bigint").alias("rows")
    )
    step_minutes = step_micros // 60_000_000
    slots = spark.range(0, 1).select(
        F.explode(
            F.sequence(start, end - F.expr(f"make_dt_interval(0, 0, {step_minutes}, 0)"),
                       F.expr(f"make_dt_interval(0, 0, {step_minutes}, 0)"))
        ).alias("slot")
    )
    slots = slots.withColumn(
        "slot_idx", F.floor((epoch_micros("slot") - epoch_micros(start)) / F.lit(step_micros)).cast("bigint")
    )
    j = slots.join(per_slot, "slot_idx", "left")
    return j.select(
        "slot",
        F.coalesce(F.col("meters"), F.lit(0)).cast("bigint").alias("meters"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def late_readings_summary(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per meter: how many rows arrive later than the allowance, and the worst delay."""
    raw = Fleet(spark, tables_dir).raw
    delay = epoch_micros(C.RECEIVED) - epoch_micros(C.TS)
    g = raw.select(C.KEY, delay.alias("d")).groupBy(C.KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("d") > F.lit(lateness_seconds * 1_000_000)).cast("bigint").alias("late_rows"),
        F.max("d").alias("max_d"),
    )
    return g.select(
        C.KEY,
        "rows",
        "late_rows",
        F.expr("max_d div 1000000").cast("bigint").alias("max_delay_seconds"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )


def approx_daily_active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct meters per day from mergeable sketches; rows exact.

    Each task builds one small HyperLogLog sketch per day and only sketches
    are shuffled, so a day with billions of rows costs a few kilobytes.
    """
    raw = Fleet(spark, tables_dir).raw.select(C.KEY, F.to_date(C.TS).alias("day"))
    g = raw.groupBy("day").agg(
        F.hll_sketch_agg(C.KEY, SKETCH_LG_K).alias("sk"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return g.select("day", F.hll_sketch_estimate("sk").cast("bigint").alias("meters"), "rows")
