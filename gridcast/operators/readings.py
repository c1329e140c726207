"""Raw-feed operators: re-deliveries, corrections, clock checks and profiles.

Everything here is a grouped aggregation, so Spark combines partial results
map-side before the shuffle.  A hot meter id with a large share of the rows
is therefore spread over many tasks instead of landing in one: the grouping
keys always include the timestamp or the clock residue, never the meter id
alone, until the data has been reduced to a handful of rows per meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import epoch_micros, every_part, is_missing, part_of

READING_VALUE_COLUMNS = (C.KEY, C.TS) + C.MEASURES


def distinct_readings(clean: DataFrame) -> DataFrame:
    """One row per distinct (meter, timestamp, four measures), NULL equal to NULL.

    ``received_at`` is the earliest arrival among the rows a reading collapses.
    Rows that share a meter and timestamp but differ in a measure all stay.
    """
    return clean.groupBy(*READING_VALUE_COLUMNS).agg(F.min(C.RECEIVED).alias(C.RECEIVED))


def conflicting_readings(distinct: DataFrame) -> DataFrame:
    """Distinct readings of every meter timestamp that carries two or more of them."""
    w = Window.partitionBy(C.KEY, C.TS)
    return (
        distinct.withColumn("versions", F.count(F.lit(1)).over(w).cast("int"))
        .where(F.col("versions") >= 2)
        .select(*READING_VALUE_COLUMNS, C.RECEIVED, "versions")
    )


def clock_profile(distinct: DataFrame, step_micros: int = C.STEP_MICROS) -> DataFrame:
    """Per meter clock facts of the distinct readings.

    A timestamp is on the meter's grid when its distance from the meter's
    first timestamp is a whole number of steps, which is the same as having
    the same residue modulo the step as the first timestamp.  Grouping first
    by (meter, residue) keeps the work an aggregation with no join back.

    Columns: entity_id, start, end, first_us, last_us, timestamps (distinct),
    conflicts (timestamps with two or more distinct readings), off_grid
    (distinct timestamps off the grid), regular, n (grid rows when regular),
    counter_values (timestamps with a non-NULL counter), last_counter and
    last_counter_us (the latest non-NULL counter and its time; for a regular
    meter each timestamp has one reading, so the value is that reading's).
    """
    per_ts = (
        distinct.groupBy(C.KEY, C.TS)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.col(C.COUNTER).isNotNull().cast("int")).alias("has_counter"),
            F.max(C.COUNTER).alias("counter"),
        )
        .withColumn("us", epoch_micros(C.TS))
        .withColumn("res", F.pmod(F.col("us"), F.lit(step_micros)))
    )
    per_res = per_ts.groupBy(C.KEY, "res").agg(
        F.count(F.lit(1)).alias("ts_count"),
        F.min("us").alias("min_us"),
        F.max("us").alias("max_us"),
        F.min(C.TS).alias("min_ts"),
        F.max(C.TS).alias("max_ts"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).alias("conflicts"),
        F.sum("has_counter").alias("counter_values"),
        F.max_by("counter", F.when(F.col("counter").isNotNull(), F.col("us"))).alias("last_counter"),
        F.max(F.when(F.col("counter").isNotNull(), F.col("us"))).alias("last_counter_us"),
    )
    prof = per_res.groupBy(C.KEY).agg(
        F.min("min_ts").alias("start"),
        F.max("max_ts").alias("end"),
        F.min("min_us").alias("first_us"),
        F.max("max_us").alias("last_us"),
        F.sum("ts_count").alias("timestamps"),
        F.sum("conflicts").alias("conflicts"),
        F.min_by("ts_count", "min_us").alias("on_grid"),
        F.count(F.lit(1)).alias("residues"),
        F.sum("counter_values").alias("counter_values"),
        F.max_by("last_counter", "last_counter_us").alias("last_counter"),
        F.max("last_counter_us").alias("last_counter_us"),
    )
    regular = (F.col("residues") == 1) & (F.col("conflicts") == 0)
    return prof.select(
        C.KEY,
        "start",
        "end",
        "first_us",
        "last_us",
        F.col("timestamps").cast("bigint").alias("timestamps"),
        F.col("conflicts").cast("bigint").alias("conflicts"),
        (F.col("timestamps") - F.col("on_grid")).cast("bigint").alias("off_grid"),
        regular.alias("regular"),
        F.when(regular, F.floor((F.col("last_us") - F.col("first_us")) / F.lit(step_micros)) + 1)
        .cast("bigint")
        .alias("n"),
        F.col("counter_values").cast("bigint").alias("counter_values"),
        "last_counter",
        "last_counter_us",
    )


def off_grid_readings(clean: DataFrame, step_micros: int = C.STEP_MICROS) -> DataFrame:
    """Distinct (meter, timestamp) pairs off the meter's own 10-minute clock.

    offset_seconds is the distance from the meter's first timestamp modulo
    the step, in whole seconds.  The per-meter first timestamp is joined back
    on meter and part, so an id that many devices share isn't one task's work.
    """
    ts = clean.select(C.KEY, C.TS).distinct().withColumn("us", epoch_micros(C.TS))
    first = ts.groupBy(C.KEY).agg(F.min("us").alias("first_us")).select("*", every_part().alias("part"))
    rem = F.pmod(F.col("us") - F.col("first_us"), F.lit(step_micros))
    return (
        ts.withColumn("part", part_of())
        .join(first, [C.KEY, "part"])
        .where(rem != 0)
        .select(C.KEY, C.TS, F.floor(rem / F.lit(1_000_000)).cast("int").alias("offset_seconds"))
    )


def readings_quality(
    raw: DataFrame,
    period_start: str = C.PERIOD_START,
    period_end: str = C.PERIOD_END,
) -> DataFrame:
    """Per meter profile of the raw feed: repeats, conflicts, clock and gaps.

    ``raw`` is the feed as stored (NaN kept) so exact repeats compare NaN to
    NaN; the distinct readings read NaN as NULL.
    """
    from gridcast.sources.tables import clean_readings

    start = F.lit(period_start).cast("timestamp_ntz")
    end = F.lit(period_end).cast("timestamp_ntz")
    cols = list(C.READING_COLUMNS)
    base = raw.select(*cols)
    per_row = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    rows = per_row.groupBy(C.KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(is_missing(m), F.col("copies")).otherwise(0)).alias(f"missing_{m}") for m in C.MEASURES],
        F.min(C.TS).alias("first_timestamp"),
        F.max(C.TS).alias("last_timestamp"),
        F.sum(F.when((F.col(C.TS) < start) | (F.col(C.TS) >= end), F.col("copies")).otherwise(0)).alias(
            "outside_period"
        ),
    )
    # Distinct readings from the already reduced per-row counts, not a rescan.
    reduced = clean_readings(per_row.select(*cols))
    prof = clock_profile(distinct_readings(reduced)).select(C.KEY, "conflicts", "off_grid")
    return rows.join(prof, C.KEY, "left").select(
        C.KEY,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.col("conflicts"), F.lit(0)).cast("bigint").alias("conflicts"),
        F.coalesce(F.col("off_grid"), F.lit(0)).cast("bigint").alias("off_grid"),
        *[F.col(f"missing_{m}").cast("bigint").alias(f"missing_{m}") for m in C.MEASURES],
        "first_timestamp",
        "last_timestamp",
        F.col("outside_period").cast("bigint").alias("outside_period"),
    )


def measures_long(distinct: DataFrame) -> DataFrame:
    """Four rows per distinct reading, one per measure, NULL values kept."""
    return distinct.unpivot([C.KEY, C.TS], list(C.MEASURES), "variable", "value").select(
        C.KEY, C.TS, "variable", "value"
    )
